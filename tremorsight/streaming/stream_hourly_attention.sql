WITH newest AS (
    SELECT project, article, access, agent, hour_ts, last(views ORDER BY ingest_time, views) AS views,
           count(DISTINCT views) > 1 AS restated
    FROM raw_api WHERE views IS NOT NULL GROUP BY ALL
)
SELECT project, agent, hour_ts, sum(views)::BIGINT AS total_views, count(DISTINCT article) AS n_articles,
       count(*) FILTER (restated) AS n_restated
FROM newest
GROUP BY ALL
