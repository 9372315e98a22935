WITH usable AS (
    SELECT manifest_name, try_cast(doc ->> '$.event.event_time_utc' AS TIMESTAMP) AS event_time,
           try_cast(doc ->> '$.window.pre_hours' AS BIGINT) AS pre_hours,
           try_cast(doc ->> '$.window.post_hours' AS BIGINT) AS post_hours
    FROM manifest_documents
    WHERE event_time IS NOT NULL AND pre_hours >= 0 AND post_hours >= 0
),
mentions AS (
    SELECT manifest_name, true AS expected,
           strftime(event_time + to_hours(unnest(generate_series(-pre_hours, post_hours))),
                    'pageviews-%Y%m%d-%H0000.gz') AS file_name
    FROM usable
    UNION ALL
    SELECT manifest_name, false, file_name FROM manifest_entries SEMI JOIN usable USING (manifest_name)
    WHERE file_name IS NOT NULL
)
SELECT manifest_name, file_name, bool_or(expected) AS expected, count(*) FILTER (NOT expected) AS times_listed,
       (SELECT count(*) FROM dump_lines WHERE dump_lines.file_name = mentions.file_name) AS n_landed_lines,
       (SELECT count(*) FROM dump_pageviews
        WHERE printf('pageviews-%s-%02d0000.gz', strftime(view_date, '%Y%m%d'), view_hour) = file_name) AS n_loaded_rows
FROM mentions
GROUP BY manifest_name, file_name
