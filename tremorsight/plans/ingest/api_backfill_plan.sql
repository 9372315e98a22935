WITH span AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM raw_api),
missing AS (SELECT article, hour_ts FROM tracked_articles, span EXCEPT SELECT article, hour_ts FROM series),
gaps AS (SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY article ORDER BY hour_ts)) AS gap FROM missing),
cut AS (
    SELECT *, count(*) OVER (PARTITION BY article, gap) AS gap_hours,
           (row_number() OVER (PARTITION BY article, gap ORDER BY hour_ts) - 1) // 25 AS request
    FROM gaps
)
SELECT article, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts, count(*) AS n_hours, gap_hours
FROM cut
GROUP BY article, gap, gap_hours, request
