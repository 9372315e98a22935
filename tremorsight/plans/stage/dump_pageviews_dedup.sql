SELECT project, article, hour_ts, first(views ORDER BY ingested_at DESC, views DESC) AS views,
       max(ingested_at) AS ingested_at, count(*) AS n_raw_rows
FROM raw_dump
GROUP BY ALL
