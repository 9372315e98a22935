SELECT event_id, article, count(*) FILTER (pre) AS baseline_hours, count(*) FILTER (NOT pre) AS response_hours,
       avg(views) FILTER (pre) AS baseline_avg, baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_views, peak_views / nullif(baseline_avg, 0) AS peak_ratio,
       peak_views >= spike_threshold AS spike_detected
FROM region_around
GROUP BY event_id, article
HAVING count(DISTINCT pre) = 2
