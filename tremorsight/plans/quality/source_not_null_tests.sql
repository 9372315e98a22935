WITH tests (source_table, column_name, n_rows, n_filled) AS (
    SELECT 'seismic_events', 'event_id', count(*), count(event_id) FROM seismic_events
    UNION ALL SELECT 'seismic_events', 'event_time', count(*), count(event_time) FROM seismic_events
    UNION ALL SELECT 'seismic_events', 'ingest_time', count(*), count(ingest_time) FROM seismic_events
    UNION ALL SELECT 'api_pageviews', 'project', count(*), count(project) FROM api_pageviews
    UNION ALL SELECT 'api_pageviews', 'article', count(*), count(article) FROM api_pageviews
    UNION ALL SELECT 'api_pageviews', 'hour_ts', count(*), count(hour_ts) FROM api_pageviews
    UNION ALL SELECT 'api_pageviews', 'ingest_time', count(*), count(ingest_time) FROM api_pageviews
)
SELECT source_table, column_name, n_rows, n_rows - n_filled AS n_failures, n_failures = 0 AS passed FROM tests
