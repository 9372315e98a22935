WITH peaks AS (
    SELECT event_id, avg(views) FILTER (pre) AS mean,
           first(hour_ts ORDER BY views DESC, hour_ts) FILTER (NOT pre) AS peak_hour
    FROM totals_around GROUP BY event_id
),
points AS (
    SELECT event_id, peak_hour, date_diff('hour', peak_hour, hour_ts) AS x, ln(views - mean) AS y
    FROM totals_around JOIN peaks USING (event_id)
    WHERE x BETWEEN 0 AND 24 AND views > mean
)
SELECT event_id, peak_hour, count(*) AS n_points, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       CASE WHEN slope < -0.001 THEN ln(2) / -slope END AS half_life_hours
FROM points
GROUP BY event_id, peak_hour
HAVING n_points >= 3
