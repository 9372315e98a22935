WITH pairs AS (
    SELECT own.event_id, own.magnitude AS own_magnitude, other.event_time < own.event_time AS earlier,
           other.event_id AS other_id, other.event_time, other.magnitude
    FROM quakes AS own
    LEFT JOIN quakes AS other
      ON other.event_time BETWEEN own.window_start AND own.window_end AND other.event_id <> own.event_id
    WHERE own.event_time IS NOT NULL
)
SELECT event_id, count(*) FILTER (earlier) AS n_before, count(*) FILTER (NOT earlier) AS n_after,
       last(other_id ORDER BY magnitude, event_time, other_id) FILTER (magnitude IS NOT NULL) AS strongest_id,
       max(magnitude) AS strongest_magnitude,
       own_magnitude IS NOT NULL AND count(*) FILTER (magnitude > own_magnitude) = 0 AS is_dominant
FROM pairs
GROUP BY event_id, own_magnitude
