WITH versions AS (
    SELECT *, min(ingest_time) OVER version AS first_seen, count(DISTINCT ingest_time) OVER version AS n_polls
    FROM raw_events
    WHERE event_id IS NOT NULL AND updated_time IS NOT NULL
    WINDOW version AS (PARTITION BY event_id, updated_time)
    QUALIFY row_number() OVER (version ORDER BY ingest_time DESC, raw_payload DESC) = 1
)
SELECT event_id, row_number() OVER history AS version_no, updated_time AS valid_from,
       lead(updated_time) OVER history AS valid_to, event_time, magnitude, depth_km, status, first_seen, n_polls,
       magnitude - lag(magnitude) OVER history AS magnitude_change
FROM versions
WINDOW history AS (PARTITION BY event_id ORDER BY updated_time)
