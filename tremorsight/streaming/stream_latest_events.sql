SELECT event_id, event_time, latitude, longitude, depth_km, magnitude, magnitude_type, place_description, status,
       updated_time AS last_updated_time
FROM quakes
