SELECT event_id, updated_time, min(ingest_time) AS first_seen, count(DISTINCT snapshot_id) AS n_polls,
       max(magnitude) AS magnitude,
       floor((epoch_us(first_seen) - epoch_us(updated_time)) / 1000000)::BIGINT AS delay_seconds
FROM features
WHERE event_id IS NOT NULL AND updated_time IS NOT NULL
GROUP BY event_id, updated_time
