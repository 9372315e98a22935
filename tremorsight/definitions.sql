-- What the statements beside the jobs share. Times are cast to plain TIMESTAMP in UTC.
WITH RECURSIVE
raw_events AS (
    SELECT * REPLACE (timezone('UTC', event_time) AS event_time, timezone('UTC', updated_time) AS updated_time,
                      timezone('UTC', ingest_time) AS ingest_time)
    FROM seismic_events
),
raw_api AS (
    SELECT * REPLACE (timezone('UTC', hour_ts) AS hour_ts, timezone('UTC', ingest_time) AS ingest_time)
    FROM api_pageviews
),
raw_dump AS (
    SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at), view_date + to_hours(view_hour) AS hour_ts
    FROM dump_pageviews
    WHERE view_hour BETWEEN 0 AND 23
),
latest AS (
    SELECT * FROM raw_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY updated_time DESC NULLS LAST, ingest_time DESC, raw_payload DESC) = 1
),
quakes AS (
    SELECT *, replace(trim(string_split(place_description, ',')[-1], ' '), ' ', '_') AS region,
           event_time - INTERVAL 72 HOUR AS window_start, event_time + INTERVAL 72 HOUR AS window_end,
           event_time - INTERVAL 1 HOUR AS baseline_end
    FROM latest
    WHERE event_id IS NOT NULL
),
totals AS (
    SELECT hour_ts, sum(views)::BIGINT AS views, count(*) AS n_rows FROM raw_api WHERE agent = 'user' GROUP BY ALL
),
series AS (
    SELECT article, hour_ts, views FROM raw_api
    WHERE agent = 'user' AND views IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article, hour_ts ORDER BY ingest_time DESC, views DESC) = 1
),
counts AS (
    SELECT * FROM raw_dump
    QUALIFY row_number() OVER (PARTITION BY project, article, hour_ts ORDER BY ingested_at DESC, views DESC) = 1
),
loaded_hours AS (SELECT DISTINCT hour_ts FROM raw_dump),
-- Every quake with every hour total of its window, null totals included, and the same without them.
observed_around AS (
    SELECT event_id, event_time, magnitude, depth_km, totals.*, hour_ts <= baseline_end AS pre,
           (epoch_us(hour_ts) - epoch_us(event_time)) // 3600000000 AS hours_from_event
    FROM quakes JOIN totals ON hour_ts BETWEEN window_start AND window_end
),
totals_around AS (SELECT * FROM observed_around WHERE views IS NOT NULL),
-- Every quake with every value that its region's article has in its window.
region_around AS (
    SELECT event_id, event_time, magnitude, depth_km, series.*, hour_ts <= baseline_end AS pre,
           (epoch_us(hour_ts) - epoch_us(event_time)) // 3600000000 AS hours_from_event
    FROM quakes JOIN series ON article = region AND hour_ts BETWEEN window_start AND window_end
),
-- Every located quake with its sequence, found by comparing all pairs and following all links.
located AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam FROM quakes
    WHERE event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
close_pairs AS MATERIALIZED (
    SELECT a.event_id AS source, b.event_id AS target
    FROM located AS a JOIN located AS b ON b.event_time BETWEEN a.window_start AND a.window_end
    WHERE sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2 <= sin(25 / 6371) ^ 2
),
chained (origin, member) AS (
    SELECT event_id, event_id FROM located UNION SELECT origin, target FROM chained JOIN close_pairs ON source = member
),
sequences AS (
    SELECT origin AS event_id, min(member) AS sequence_id, count(*) AS n_events, min(event_time) AS sequence_start,
           max(event_time) AS sequence_end,
           first(member ORDER BY magnitude DESC NULLS LAST, event_time, member) AS main_event_id
    FROM chained JOIN located ON located.event_id = member
    GROUP BY origin
),
-- Every series value with the number, sum and sum of squares of the 72 hours before it.
with_past AS (
    SELECT *, count(views) OVER past AS n, sum(views) OVER past AS s, sum(views::HUGEINT * views) OVER past AS q
    FROM series
    WINDOW past AS (
        PARTITION BY article ORDER BY hour_ts RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
),
spiking AS (
    SELECT * FROM with_past
    WHERE n >= 48 AND n * views > s AND (n * views - s) * (n * views - s) * (n - 1) >= 9 * n * (n * q - s * s)
),
-- Dump lines as fields. Invalid UTF-8 is cut, in hex, into whole characters and maximal broken ones.
line_fields AS (
    SELECT file_name, line, string_split(regexp_replace(coalesce(try(decode(line)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN regexp_extract_all(hex(line),
            '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..')
    ], '')), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), ' ') AS fields
    FROM dump_lines
),
manifest_documents AS (SELECT manifest_name, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM manifests),
manifest_entries AS (
    SELECT manifest_name, unnest(json_extract_string(doc, '$.files[*]')) AS file_name FROM manifest_documents
),
-- Every valid file name that is landed or listed, with its hour.
file_hours AS (
    SELECT file_name, try_strptime(file_name[11:21], '%Y%m%d-%H') AS hour_ts
    FROM (SELECT file_name FROM dump_lines UNION SELECT file_name FROM manifest_entries)
    WHERE regexp_matches(file_name, '^pageviews-[0-9]{8}-([01][0-9]|2[0-3])0000\.gz') AND hour_ts IS NOT NULL
),
parsed_lines AS (
    SELECT file_name, line, hour_ts, len(fields) < 3 AS is_short, fields[1] AS project, fields[2] AS article,
           CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS views
    FROM line_fields LEFT JOIN file_hours USING (file_name)
),
accepted_manifests AS (
    SELECT manifest_name FROM manifest_documents
    WHERE json_type(doc, '$.base_url') = 'VARCHAR' AND json_type(doc, '$.files') = 'ARRAY'
    EXCEPT SELECT manifest_name FROM manifest_entries ANTI JOIN file_hours USING (file_name)
),
features AS (
    SELECT snapshot_id, timezone('UTC', fetched_at) AS ingest_time, feature ->> 'id' AS event_id,
           epoch_ms(nullif((feature ->> '$.properties.time')::BIGINT, 0)) AS event_time,
           epoch_ms(nullif((feature ->> '$.properties.updated')::BIGINT, 0)) AS updated_time,
           (feature ->> '$.properties.mag')::DOUBLE AS magnitude,
           (feature ->> '$.geometry.coordinates[2]')::DOUBLE AS depth_km
    FROM (SELECT *, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.features[*]')) AS feature
          FROM feed_snapshots)
),
items AS (
    SELECT article, timezone('UTC', fetched_at) AS ingest_time, (item ->> 'views')::BIGINT AS views,
           try_strptime(item ->> 'timestamp', '%Y%m%d%H') AS hour_ts
    FROM (SELECT *, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]')) AS item
          FROM api_responses WHERE http_status = 200)
    WHERE regexp_full_match(item ->> 'timestamp', '[0-9]{8}([01][0-9]|2[0-3])') AND hour_ts IS NOT NULL
)
