WITH project_totals AS (SELECT project, hour_ts, sum(views)::BIGINT AS total FROM counts GROUP BY ALL),
filled AS (
    SELECT project, hour_ts, total
    FROM (FROM (SELECT DISTINCT project FROM counts), loaded_hours) LEFT JOIN project_totals USING (project, hour_ts)
),
around AS (
    SELECT event_id, project, hour_ts, total, coalesce(total, 0) AS views, hour_ts <= baseline_end AS pre
    FROM quakes JOIN filled ON hour_ts BETWEEN window_start AND window_end
    WHERE magnitude >= 6
),
baselines AS (
    SELECT event_id, project, avg(views) FILTER (pre) AS baseline_avg,
           baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold
    FROM around GROUP BY event_id, project HAVING count(total) > 0 AND spike_threshold IS NOT NULL
)
SELECT event_id, project, baseline_avg, spike_threshold, max(views) AS peak_views,
       min(hour_ts) FILTER (views >= spike_threshold AND views > baseline_avg) AS onset_hour
FROM baselines JOIN around USING (event_id, project)
WHERE NOT pre
GROUP BY event_id, project, baseline_avg, spike_threshold
