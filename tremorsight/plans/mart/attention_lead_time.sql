WITH reports AS (
    SELECT event_id, min(ingest_time) AS first_listed,
           first(magnitude ORDER BY ingest_time, updated_time NULLS FIRST, magnitude NULLS FIRST) AS first_magnitude
    FROM raw_events GROUP BY event_id
),
baselines AS (
    SELECT event_id, avg(views) AS mean, mean + 3 * stddev_samp(views) AS threshold
    FROM region_around WHERE pre GROUP BY event_id
)
SELECT event_id, article, magnitude, first_magnitude, first_listed, min(hour_ts) AS onset_hour,
       floor((epoch_us(first_listed) - epoch_us(onset_hour + INTERVAL 1 HOUR)) / 1000000)::BIGINT AS lead_seconds
FROM region_around JOIN baselines USING (event_id) JOIN reports USING (event_id)
WHERE NOT pre AND hour_ts <= event_time + INTERVAL 6 HOUR AND views >= threshold AND views > mean
GROUP BY event_id, article, magnitude, first_magnitude, first_listed
