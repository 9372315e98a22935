-- What the stream emits if rows arrive in the order of their ingest_time.
WITH counted AS (FROM raw_api WHERE agent = 'user' AND views IS NOT NULL),
credible_hours AS (
    SELECT arrival FROM (SELECT DISTINCT date_trunc('hour', ingest_time) AS arrival FROM counted)
    QUALIFY coalesce(arrival <= lag(arrival) OVER (ORDER BY arrival) + INTERVAL 7 DAY, true)
),
closed AS (
    SELECT * EXCLUDE (ingest_time), date_trunc('hour', window_end) + INTERVAL 37 HOUR AS closed_at FROM quakes
    WHERE closed_at <= (SELECT max(arrival) FROM credible_hours)
),
around AS (
    SELECT event_id, hour_ts, hour_ts <= baseline_end AS pre, sum(views)::BIGINT AS views
    FROM closed JOIN counted ON hour_ts BETWEEN window_start AND window_end AND ingest_time < closed_at
    GROUP BY ALL
),
scores AS (
    SELECT event_id, count(*) FILTER (pre) AS baseline_hours, count(*) FILTER (NOT pre) AS response_hours,
           avg(views) FILTER (pre) AS baseline_avg,
           baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
           max(views) FILTER (NOT pre) AS peak_views, peak_views >= spike_threshold AS spike_detected
    FROM around GROUP BY event_id HAVING count(DISTINCT pre) = 2
)
SELECT event_id, event_time, closed_at, scores.* EXCLUDE (event_id),
       coalesce(least(baseline_hours, response_hours) >= 48, false) AS data_completeness_flag
FROM closed LEFT JOIN scores USING (event_id)
