WITH clean AS (SELECT hour_ts, sum(views)::BIGINT AS clean_views FROM series GROUP BY ALL)
SELECT event_id, avg(clean_views) FILTER (pre) AS baseline_avg,
       baseline_avg + 3 * stddev_samp(clean_views) FILTER (pre) AS spike_threshold,
       max(clean_views) FILTER (NOT pre) AS peak_views, peak_views >= spike_threshold AS spike_detected,
       max(views) FILTER (NOT pre) >= avg(views) FILTER (pre) + 3 * stddev_samp(views) FILTER (pre)
           AS raw_spike_detected,
       spike_detected <> raw_spike_detected AS verdict_changed
FROM totals_around JOIN clean USING (hour_ts)
GROUP BY event_id
HAVING spike_detected IS NOT NULL
