WITH trials AS (
    SELECT *, count(*) OVER response AS n_response, n * max(views) OVER response - s AS excess,
           EXISTS (FROM quakes
                   WHERE magnitude >= 6 AND event_time BETWEEN hour_ts AND hour_ts + INTERVAL 72 HOUR) AS strong_quake
    FROM with_past
    WINDOW response AS (PARTITION BY article ORDER BY hour_ts RANGE BETWEEN CURRENT ROW AND INTERVAL 72 HOUR FOLLOWING)
)
SELECT article, strong_quake, count(*) AS n_trials,
       count(*) FILTER (excess >= 0 AND excess * excess * (n - 1) >= 9 * n * (n * q - s * s)) AS n_fired,
       n_fired / n_trials AS fire_rate
FROM trials
WHERE n >= 48 AND n_response >= 48
GROUP BY article, strong_quake
