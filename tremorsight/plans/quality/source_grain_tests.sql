WITH keys (source_table, n, n_values) AS (
    SELECT 'seismic_events', count(*), count(DISTINCT raw_payload)
    FROM seismic_events WHERE event_id IS NOT NULL GROUP BY event_id, ingest_time
    UNION ALL
    SELECT 'api_pageviews', count(*), count(DISTINCT coalesce(views::VARCHAR, 'null'))
    FROM api_pageviews GROUP BY project, article, access, agent, hour_ts
    UNION ALL
    SELECT 'dump_pageviews', count(*), count(DISTINCT views)
    FROM dump_pageviews GROUP BY project, article, view_date, view_hour
),
sources (source_table) AS (VALUES ('seismic_events'), ('api_pageviews'), ('dump_pageviews'))
SELECT source_table, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (n_values > 1) AS n_conflicting_keys,
       coalesce(max(n), 0) AS max_rows_per_key, n_repeated_keys = 0 AS passed
FROM sources LEFT JOIN keys USING (source_table)
GROUP BY source_table
