SELECT event_id, hour_ts, hours_from_event, views AS total_views, n_rows FROM observed_around
