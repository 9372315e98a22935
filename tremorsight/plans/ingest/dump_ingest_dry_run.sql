WITH files AS (SELECT DISTINCT * FROM manifest_entries),
figures AS (
    SELECT manifest_name, count(DISTINCT file_name) AS n_files,
           count(DISTINCT file_name) FILTER (line IS NULL) AS n_missing, count(line) AS n_lines,
           count(*) FILTER (is_short) AS n_short,
           count(*) FILTER (NOT is_short AND project LIKE 'en%') AS n_english,
           count(*) FILTER (NOT is_short AND project NOT LIKE 'en%' AND views IS NULL) AS n_bad_views,
           count(views) FILTER (project NOT LIKE 'en%') AS n_rows
    FROM accepted_manifests LEFT JOIN files USING (manifest_name) LEFT JOIN parsed_lines USING (file_name)
    GROUP BY ALL
)
SELECT manifest_name, n_files IS NOT NULL AS accepted, figures.* EXCLUDE (manifest_name)
FROM manifests LEFT JOIN figures USING (manifest_name)
