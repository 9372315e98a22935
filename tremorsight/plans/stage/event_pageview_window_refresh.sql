SELECT event_id, event_time, hour_ts, (epoch_us(hour_ts) - epoch_us(event_time)) // 3600000000 AS hours_from_event,
       project, article, views, agent, access
FROM quakes JOIN raw_api ON hour_ts BETWEEN window_start AND window_end
WHERE magnitude >= 6
