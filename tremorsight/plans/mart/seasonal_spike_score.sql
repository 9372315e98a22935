WITH clean AS (SELECT hour_ts, hour(hour_ts) AS hour_of_day, sum(views) AS total FROM series GROUP BY ALL),
around AS (SELECT event_id, pre, hour_of_day, total FROM totals_around JOIN clean USING (hour_ts)),
usual AS (SELECT event_id, hour_of_day, avg(total) AS expected FROM around WHERE pre GROUP BY ALL)
SELECT event_id, count(*) AS n_hours, sum(total)::BIGINT AS observed_views, sum(expected) AS expected_views,
       observed_views / expected_views AS lift, max(total / expected) AS peak_ratio
FROM around JOIN usual USING (event_id, hour_of_day)
WHERE NOT pre AND expected > 0
GROUP BY event_id
