WITH settings AS (FROM (SELECT unnest([24, 48, 72]) AS half_window_hours), (SELECT unnest([2, 3, 4]) AS sigma)),
verdicts AS (
    SELECT half_window_hours, sigma, event_id,
           max(views) FILTER (NOT pre) >= avg(views) FILTER (pre) + sigma * stddev_samp(views) FILTER (pre) AS spiked
    FROM settings
    LEFT JOIN totals_around ON abs(epoch_us(hour_ts) - epoch_us(event_time)) <= half_window_hours * 3600000000
    GROUP BY half_window_hours, sigma, event_id
),
usual AS (SELECT event_id, spiked AS usually FROM verdicts WHERE half_window_hours = 72 AND sigma = 3)
SELECT half_window_hours, sigma, count(spiked) AS n_scored, count(*) FILTER (spiked) AS n_spikes,
       count(*) FILTER (spiked <> usually) AS n_changed
FROM verdicts LEFT JOIN usual USING (event_id)
GROUP BY ALL
