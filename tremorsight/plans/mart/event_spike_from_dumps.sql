WITH dump_totals AS (
    SELECT hour_ts,
           sum(if(project = 'en.pedia' AND article IN (SELECT article FROM tracked_articles), views, 0))::BIGINT
               AS views
    FROM counts GROUP BY hour_ts
),
around AS (
    SELECT event_id, views, hour_ts <= baseline_end AS pre
    FROM quakes JOIN dump_totals ON hour_ts BETWEEN window_start AND window_end
)
SELECT event_id, count(*) FILTER (pre) AS baseline_hours, count(*) FILTER (NOT pre) AS response_hours,
       avg(views) FILTER (pre) AS baseline_avg, baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_views, peak_views >= spike_threshold AS spike_detected,
       least(baseline_hours, response_hours) >= 48 AS data_completeness_flag
FROM around
GROUP BY event_id
HAVING count(DISTINCT pre) = 2
