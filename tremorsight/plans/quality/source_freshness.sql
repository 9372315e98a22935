WITH loads (source_table, ingest_time) AS (
    SELECT 'seismic_events', ingest_time FROM raw_events UNION ALL SELECT 'api_pageviews', ingest_time FROM raw_api
),
sources (source_table) AS (VALUES ('seismic_events'), ('api_pageviews')),
checks AS (SELECT unnest(['2025-03-31 03:00', '2025-03-31 12:00', '2025-04-01 06:00'])::TIMESTAMP AS checked_at)
SELECT source_table, checked_at, max(ingest_time) FILTER (ingest_time <= checked_at) AS max_loaded_at,
       (epoch_us(checked_at) - epoch_us(max_loaded_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds <= 6 * 3600 THEN 'pass' WHEN age_seconds <= 24 * 3600 THEN 'warn' ELSE 'error'
       END AS status
FROM (FROM sources, checks) LEFT JOIN loads USING (source_table)
GROUP BY source_table, checked_at
