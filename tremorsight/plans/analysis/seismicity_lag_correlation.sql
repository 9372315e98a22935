WITH activity AS (
    SELECT date_trunc('hour', event_time) AS quake_hour, max(magnitude) AS strongest
    FROM quakes WHERE magnitude BETWEEN 0 AND 10 GROUP BY ALL
),
lagged AS (SELECT *, unnest(generate_series(-6, 24))::INTEGER AS lag_hours FROM series)
SELECT article, lag_hours, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 THEN nullif(corr(views, coalesce(strongest, 0)), 'nan') END AS correlation
FROM lagged LEFT JOIN activity ON quake_hour = hour_ts - to_hours(lag_hours)
GROUP BY article, lag_hours
