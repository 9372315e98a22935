WITH span AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM raw_dump),
hourly AS (
    SELECT hour_ts, count(DISTINCT ingested_at) AS n_loads, count(project) AS n_rows,
           count(DISTINCT (project, article)) FILTER (project IS NOT NULL) AS n_keys,
           min(ingested_at) AS first_loaded_at
    FROM span LEFT JOIN raw_dump USING (hour_ts)
    GROUP BY hour_ts
),
loads AS (SELECT hour_ts, count(DISTINCT (project, article)) AS load_keys FROM raw_dump GROUP BY hour_ts, ingested_at)
SELECT hour_ts, n_loads, n_rows, n_keys,
       (SELECT count(*) FROM loads WHERE loads.hour_ts = hourly.hour_ts AND load_keys < n_keys) AS n_partial_loads,
       first_loaded_at,
       CASE WHEN n_rows = 0 THEN 'missing' WHEN n_loads > 1 THEN 'repeated'
            WHEN n_keys < greatest(lag(n_keys, 1, 0) OVER by_hour, lead(n_keys, 1, 0) OVER by_hour) / 2 THEN 'thin'
            ELSE 'ok' END AS status
FROM hourly
WINDOW by_hour AS (ORDER BY hour_ts)
