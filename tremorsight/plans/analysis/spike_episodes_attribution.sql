WITH runs AS (
    SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY article ORDER BY hour_ts)) AS run FROM spiking
),
episodes AS (
    SELECT article, min(hour_ts) AS start_ts, max(hour_ts) AS end_ts, count(*) AS n_hours, max(views) AS peak_views
    FROM runs GROUP BY article, run
)
SELECT episodes.*, event_id, magnitude
FROM episodes
LEFT JOIN (FROM quakes WHERE magnitude >= 5)
  ON event_time >= start_ts - INTERVAL 6 HOUR AND event_time < start_ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY article, start_ts ORDER BY magnitude DESC, event_time DESC, event_id DESC) = 1
