WITH rules (source_table, rule_name, n_checked, n_failures) AS (
    SELECT 'seismic_events', 'latitude', count(latitude), count(*) FILTER (abs(latitude) > 90) FROM raw_events
    UNION ALL
    SELECT 'seismic_events', 'longitude', count(longitude), count(*) FILTER (abs(longitude) > 180) FROM raw_events
    UNION ALL
    SELECT 'seismic_events', 'depth_km', count(depth_km), count(*) FILTER (depth_km < -10 OR depth_km > 800)
    FROM raw_events
    UNION ALL
    SELECT 'seismic_events', 'magnitude', count(magnitude), count(*) FILTER (magnitude < -2 OR magnitude > 10)
    FROM raw_events
    UNION ALL
    SELECT 'seismic_events', 'updated_after_event', count(updated_time - event_time),
           count(*) FILTER (updated_time < event_time)
    FROM raw_events
    UNION ALL
    SELECT 'api_pageviews', 'views', count(views), count(*) FILTER (views < 0) FROM raw_api
    UNION ALL
    SELECT 'api_pageviews', 'fetched_after_hour', count(*), count(*) FILTER (ingest_time < hour_ts) FROM raw_api
    UNION ALL
    SELECT 'dump_pageviews', 'views', count(*), count(*) FILTER (views < 0) FROM dump_pageviews
    UNION ALL
    SELECT 'dump_pageviews', 'view_hour', count(*), count(*) FILTER (view_hour NOT BETWEEN 0 AND 23) FROM dump_pageviews
)
SELECT *, n_failures = 0 AS passed FROM rules
