WITH mains AS (
    SELECT sequence_id, n_events, main_event_id, magnitude, region AS article, sequence_start, baseline_end, window_end
    FROM sequences JOIN quakes USING (event_id)
    WHERE event_id = main_event_id
),
around AS (
    SELECT *, hour_ts BETWEEN sequence_start - INTERVAL 72 HOUR AND sequence_start - INTERVAL 1 HOUR AS pre,
           hour_ts > baseline_end AND hour_ts <= window_end AS post
    FROM mains JOIN series USING (article)
)
SELECT sequence_id, n_events, main_event_id, magnitude, article, avg(views) FILTER (pre) AS baseline_avg,
       baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold, max(views) FILTER (post) AS peak_views,
       peak_views >= spike_threshold AS spike_detected
FROM around
GROUP BY sequence_id, n_events, main_event_id, magnitude, article
HAVING spike_detected IS NOT NULL
