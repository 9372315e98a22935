SELECT region AS article, count(*) AS n_events, max(magnitude) AS max_magnitude, max(event_time) AS last_event_time,
       region IN (SELECT article FROM tracked_articles) AS is_tracked
FROM quakes
WHERE region <> ''
GROUP BY region
