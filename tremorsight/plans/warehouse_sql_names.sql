WITH phases (phase_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2025-03-14'), (2, TIMESTAMP '2025-03-24'), (3, TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity')
),
names (table_name) AS (
    VALUES ('raw.dump_pageviews'), ('raw.api_pageviews'), ('raw.seismic_events'), ('stage.event_windows'),
           ('stage.watched_article_hourly'), ('mart.event_attention_spike')
),
dump AS (
    SELECT *, timezone('UTC', ingested_at) AS loaded_at FROM phases, dump_pageviews
    WHERE loaded_at < cutoff AND phase_no < 4
),
api AS (FROM phases JOIN raw_api ON ingest_time < cutoff),
events AS (FROM phases JOIN raw_events ON ingest_time < cutoff),
seen AS (
    FROM events QUALIFY row_number() OVER (
        PARTITION BY phase_no, event_id ORDER BY updated_time DESC NULLS LAST, ingest_time DESC, raw_payload DESC) = 1
),
around AS (
    SELECT phase_no, event_id, event_time, views, hour_ts <= event_time - INTERVAL 1 HOUR AS pre
    FROM seen JOIN (SELECT phase_no, hour_ts, sum(views) AS views FROM api WHERE agent = 'user' GROUP BY ALL)
    USING (phase_no)
    WHERE event_id IS NOT NULL AND hour_ts BETWEEN event_time - INTERVAL 72 HOUR AND event_time + INTERVAL 72 HOUR
),
shown (phase_no, table_name, views, moment) AS (
    SELECT phase_no, 'raw.dump_pageviews', views, loaded_at FROM dump
    UNION ALL SELECT phase_no, 'raw.api_pageviews', views, ingest_time FROM api
    UNION ALL SELECT phase_no, 'raw.seismic_events', NULL, ingest_time FROM events
    UNION ALL SELECT phase_no, 'stage.event_windows', NULL, event_time + INTERVAL 72 HOUR FROM seen
    UNION ALL SELECT phase_no, 'stage.watched_article_hourly', sum(views), view_date + to_hours(view_hour) FROM dump
        WHERE project = 'en.pedia' AND view_hour BETWEEN 0 AND 23 AND article IN (
            'Tessaly_Ridge_earthquake', 'Earthquake', 'Valdoria', 'Seismology', 'Orrin_Vale_County,_Valdoria')
        GROUP BY phase_no, article, view_date, view_hour
    UNION ALL SELECT phase_no, 'mart.event_attention_spike', sum(views) FILTER (NOT pre), event_time FROM around
        GROUP BY phase_no, event_id, event_time HAVING count(DISTINCT pre) = 2
)
SELECT phase_no, table_name, count(shown.phase_no) AS n_rows, sum(views)::BIGINT AS total_views, max(moment) AS latest_time
FROM phases CROSS JOIN names LEFT JOIN shown USING (phase_no, table_name)
GROUP BY ALL
