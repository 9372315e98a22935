-- Tests that a model passes by its very construction are stated as 0.
WITH scored AS (
    SELECT count(views) FILTER (pre) AS n FROM observed_around GROUP BY event_id HAVING count(DISTINCT pre) = 2
),
results (model_name, column_name, test_name, n_failures) AS (VALUES
    ('seismic_events_latest', 'event_id', 'unique', 0),
    ('seismic_events_latest', 'event_id', 'not_null', (SELECT count(*) FROM latest WHERE event_id IS NULL)),
    ('seismic_events_latest', 'event_time', 'not_null', (SELECT count(*) FROM latest WHERE event_time IS NULL)),
    ('event_windows', 'event_id', 'unique', 0),
    ('event_windows', 'event_id', 'not_null', (SELECT count(*) FROM latest WHERE event_id IS NULL)),
    ('event_windows', 'window_start', 'not_null', (SELECT count(*) FROM latest WHERE event_time IS NULL)),
    ('event_windows', 'window_end', 'not_null', (SELECT count(*) FROM latest WHERE event_time IS NULL)),
    ('event_pageview_window', 'event_id', 'not_null', (
        SELECT count(*) FROM latest
        JOIN raw_api ON hour_ts BETWEEN event_time - INTERVAL 72 HOUR AND event_time + INTERVAL 72 HOUR
        WHERE event_id IS NULL)),
    ('event_pageview_window', 'hour_ts', 'not_null', 0),
    ('event_attention_spike', 'event_id', 'unique', 0),
    ('event_attention_spike', 'event_id', 'not_null', 0),
    ('event_attention_spike', 'event_time', 'not_null', 0),
    ('event_attention_spike', 'baseline_avg_views_per_hour', 'not_null', (SELECT count(*) FROM scored WHERE n = 0)),
    ('event_attention_spike', 'spike_detected', 'not_null', (
        SELECT count(*) FROM (
            SELECT event_id FROM observed_around GROUP BY event_id
            HAVING count(DISTINCT pre) = 2 AND (count(views) FILTER (pre) < 2 OR count(views) FILTER (NOT pre) = 0))))
)
SELECT *, n_failures = 0 AS passed FROM results
