SELECT event_id, date_diff('hour', earlier.hour_ts, later.hour_ts)::INTEGER AS lag_hours, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 THEN nullif(corr(later.views, earlier.views), 'nan') END AS correlation
FROM totals_around AS later JOIN totals_around AS earlier USING (event_id)
WHERE lag_hours IN (1, 2, 3, 6, 12, 24)
GROUP BY event_id, lag_hours
