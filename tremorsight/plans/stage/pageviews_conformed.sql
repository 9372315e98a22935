SELECT * FROM (
    SELECT project, article, agent, access, hour_ts, views, ingest_time AS loaded_at, 'api' AS source_kind
    FROM raw_api WHERE views IS NOT NULL
    UNION ALL
    SELECT project, article, 'user', 'all-access', hour_ts, views, ingested_at, 'dump' FROM raw_dump
)
QUALIFY row_number() OVER (
    PARTITION BY project, article, agent, access, hour_ts ORDER BY source_kind, loaded_at DESC, views DESC) = 1
