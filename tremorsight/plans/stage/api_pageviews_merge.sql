WITH fetched AS (
    SELECT project, article, access, agent, hour_ts, views, ingest_time, true AS is_old FROM raw_api
    UNION ALL
    SELECT 'en.pedia', article, 'all-access', 'user', hour_ts, views, ingest_time, false FROM items
),
winners AS (
    SELECT project, article, access, agent, hour_ts, first(views ORDER BY ingest_time DESC, views DESC) AS views,
           max(ingest_time) AS ingest_time,
           first(views ORDER BY ingest_time DESC, views DESC) FILTER (is_old) AS old_views
    FROM fetched
    WHERE views IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (old_views),
       CASE WHEN old_views IS NULL THEN 'inserted' WHEN old_views <> views THEN 'updated' ELSE 'unchanged'
       END AS change_type
FROM winners
