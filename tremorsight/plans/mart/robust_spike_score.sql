WITH baselines AS (
    SELECT event_id, median(views::DOUBLE) AS baseline_median, mad(views::DOUBLE) AS baseline_mad,
           baseline_median + 3 * 1.4826 * baseline_mad AS robust_threshold
    FROM totals_around WHERE pre GROUP BY event_id
)
SELECT event_id, baseline_median, baseline_mad, robust_threshold, max(views) AS peak_views,
       count(*) FILTER (views >= robust_threshold) AS hours_above_threshold, hours_above_threshold > 0 AS spike_detected
FROM baselines JOIN totals_around USING (event_id)
WHERE NOT pre
GROUP BY event_id, baseline_median, baseline_mad, robust_threshold
