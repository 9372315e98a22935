SELECT event_id, magnitude, avg(views) FILTER (pre) AS baseline_avg_views_per_hour,
       baseline_avg_views_per_hour + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_hourly_views, peak_hourly_views >= spike_threshold AS spike_detected,
       count(*) FILTER (pre) AS baseline_hours_observed, count(*) FILTER (NOT pre) AS response_hours_observed
FROM observed_around
GROUP BY event_id, magnitude
HAVING count(DISTINCT pre) = 2
