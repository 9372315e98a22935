WITH loads (source_table, ingest_time, about) AS (
    SELECT 'seismic_events', ingest_time, updated_time FROM raw_events
    UNION ALL SELECT 'api_pageviews', ingest_time, hour_ts FROM raw_api
)
SELECT source_table, time_bucket(INTERVAL 6 HOUR, ingest_time) AS window_start, count(*) AS n_rows,
       count(*) FILTER (delay > 36 * 3600) AS n_late, avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(ingest_time) - epoch_us(about)) / 1000000)::BIGINT AS delay FROM loads)
GROUP BY ALL
