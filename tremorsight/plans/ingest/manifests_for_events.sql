WITH needed AS (
    SELECT event_id, event_time, magnitude,
           date_trunc('hour', event_time) + to_hours(unnest(generate_series(-6, 24))) AS hour_ts
    FROM quakes WHERE event_time IS NOT NULL
),
named AS (SELECT *, strftime(hour_ts, 'pageviews-%Y%m%d-%H0000.gz') AS name FROM needed)
SELECT event_id, event_time, magnitude, list(name ORDER BY hour_ts) AS files,
       coalesce(list(name ORDER BY hour_ts) FILTER (hour_ts NOT IN (FROM loaded_hours)), []) AS files_to_load
FROM named
GROUP BY event_id, event_time, magnitude
