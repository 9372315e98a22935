WITH all_quakes AS (
    SELECT * FROM (FROM raw_events UNION ALL BY NAME FROM features)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY updated_time DESC NULLS LAST, ingest_time DESC, event_time DESC NULLS LAST,
                 magnitude DESC NULLS LAST, depth_km DESC NULLS LAST) = 1
),
all_totals AS (
    SELECT hour_ts, sum(views)::BIGINT AS views FROM (FROM totals UNION ALL BY NAME FROM items) GROUP BY ALL
),
around AS (
    SELECT event_id, magnitude, views, hour_ts <= event_time - INTERVAL 1 HOUR AS pre
    FROM all_quakes JOIN all_totals ON hour_ts BETWEEN event_time - INTERVAL 72 HOUR AND event_time + INTERVAL 72 HOUR
)
SELECT event_id, magnitude, avg(views) FILTER (pre) AS baseline_avg_views_per_hour,
       baseline_avg_views_per_hour + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_hourly_views, peak_hourly_views >= spike_threshold AS spike_detected,
       least(count(*) FILTER (pre), count(*) FILTER (NOT pre)) >= 48 AS data_completeness_flag
FROM around
GROUP BY event_id, magnitude
HAVING count(DISTINCT pre) = 2
