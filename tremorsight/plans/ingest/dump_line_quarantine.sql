SELECT file_name, hex(line) AS line_hex,
       CASE WHEN hour_ts IS NULL THEN 'bad_file_name' WHEN is_short THEN 'too_few_fields' ELSE 'bad_views'
       END AS reason,
       count(*) AS n_lines
FROM parsed_lines
WHERE hour_ts IS NULL OR views IS NULL
GROUP BY ALL
