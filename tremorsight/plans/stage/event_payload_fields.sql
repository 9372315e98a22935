SELECT event_id, (raw_payload ->> '$.properties.felt')::BIGINT AS felt_reports,
       (raw_payload ->> '$.properties.tsunami')::DOUBLE = 1 AS tsunami,
       raw_payload ->> '$.properties.net' AS network, raw_payload ->> '$.properties.type' AS event_type,
       list_sort(list_distinct(regexp_extract_all(coalesce(raw_payload ->> '$.properties.ids', ''), '[^,]+')))
           AS known_ids,
       (SELECT max((any_row.raw_payload ->> '$.properties.felt')::BIGINT) FROM seismic_events AS any_row
        WHERE any_row.event_id = quakes.event_id) AS max_felt_reports
FROM quakes
