SELECT event_id, count(*) FILTER (pre) AS baseline_hours, count(*) FILTER (NOT pre) AS response_hours,
       avg(views) FILTER (pre) AS baseline_avg, baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_views, peak_views >= spike_threshold AS spike_detected
FROM totals_around
GROUP BY event_id
HAVING count(DISTINCT pre) = 2
