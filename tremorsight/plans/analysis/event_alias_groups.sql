WITH RECURSIVE mentions AS (
    SELECT DISTINCT event_id, unnest(regexp_extract_all(raw_payload ->> '$.properties.ids', '[^,]+')) AS piece
    FROM seismic_events WHERE event_id IS NOT NULL
),
links (source, target) AS MATERIALIZED (
    FROM mentions UNION SELECT piece, event_id FROM mentions UNION SELECT event_id, event_id FROM quakes
),
reached (origin, member) AS (
    SELECT source, source FROM links UNION SELECT origin, target FROM reached JOIN links ON source = member
)
SELECT origin AS event_id, min(member) AS canonical_id, count(*) AS n_ids,
       origin IN (SELECT event_id FROM quakes) AS has_rows
FROM reached
GROUP BY origin
