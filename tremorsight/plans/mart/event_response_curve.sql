WITH baselines AS (SELECT event_id, avg(views) AS mean FROM region_around WHERE hours_from_event < 0 GROUP BY ALL)
SELECT floor(magnitude)::BIGINT AS magnitude_band, hours_from_event, count(DISTINCT event_id) AS n_events,
       count(*) AS n_values, avg(views / mean) AS mean_ratio, median(views / mean) AS median_ratio
FROM region_around JOIN baselines USING (event_id)
WHERE mean > 0 AND magnitude IS NOT NULL
GROUP BY ALL
