WITH scores AS (
    SELECT event_id, avg(views) FILTER (pre) AS mean, mean + 3 * stddev_samp(views) FILTER (pre) AS threshold,
           first(hour_ts ORDER BY views DESC, hour_ts) FILTER (NOT pre) AS peak_hour
    FROM totals_around GROUP BY event_id
)
SELECT event_id, max(views) AS peak_views, peak_hour,
       min(hours_from_event) FILTER (hour_ts = peak_hour) AS true_peak_hours_from_event,
       min(hour_ts) FILTER (views >= threshold) AS onset_hour,
       min(hour_ts) FILTER (hour_ts > peak_hour AND views <= mean) AS recovery_hour
FROM scores JOIN totals_around USING (event_id)
WHERE NOT pre AND threshold IS NOT NULL
GROUP BY event_id, peak_hour
