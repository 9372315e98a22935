WITH runs (run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-03-14'), (2, TIMESTAMP '2025-03-24'), (3, TIMESTAMP 'infinity')
),
stored AS (
    SELECT run_no, event_id, event_time, magnitude, depth_km
    FROM runs JOIN raw_events ON ingest_time < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY run_no, event_id ORDER BY updated_time DESC NULLS LAST, ingest_time DESC, raw_payload DESC) = 1
)
SELECT run_no, event_id, CASE row_number() OVER history WHEN 1 THEN 'insert' ELSE 'update' END AS change_type,
       event_time, event_time - INTERVAL 72 HOUR AS window_start, event_time + INTERVAL 72 HOUR AS window_end,
       144::BIGINT AS window_hours, magnitude AS event_magnitude, depth_km AS event_depth_km
FROM stored
WINDOW history AS (PARTITION BY event_id ORDER BY run_no)
QUALIFY lag((event_time, magnitude, depth_km)) OVER history IS DISTINCT FROM (event_time, magnitude, depth_km)
