SELECT event_id, article, hour_ts, max(views) AS max_views, max(magnitude) AS max_magnitude
FROM raw_events
JOIN raw_api
  ON article = replace(trim(string_split(place_description, ',')[-1], ' '), ' ', '_')
 AND hour_ts > event_time - INTERVAL 1 HOUR AND hour_ts <= event_time + INTERVAL 24 HOUR
WHERE event_id IS NOT NULL AND magnitude >= 4 AND agent = 'user' AND views IS NOT NULL
GROUP BY ALL
