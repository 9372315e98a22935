-- Each coefficient is the slope on what is left of its feature once the other feature is fitted out.
WITH points AS (
    SELECT magnitude AS a, depth_km AS b, ln((1 + max(views) FILTER (NOT pre)) / (1 + avg(views) FILTER (pre))) AS y
    FROM region_around
    WHERE views >= 0 AND magnitude BETWEEN 0 AND 10 AND depth_km BETWEEN -10 AND 800
    GROUP BY event_id, magnitude, depth_km
    HAVING y IS NOT NULL
),
partialled AS (
    SELECT *, a - b * regr_slope(a, b) OVER () AS own_a, b - a * regr_slope(b, a) OVER () AS own_b FROM points
    QUALIFY count(*) OVER () >= 3 AND abs(corr(a, b) OVER ()) < 1 - 1e-12 AND min(y) OVER () < max(y) OVER ()
),
fitted AS (SELECT *, regr_slope(y, own_a) OVER () AS coef_a, regr_slope(y, own_b) OVER () AS coef_b FROM partialled)
SELECT (SELECT count(*) FROM points) AS n_events, avg(y - coef_a * a - coef_b * b) AS intercept,
       min(coef_a) AS coef_magnitude, min(coef_b) AS coef_depth_km,
       1 - var_pop(y - coef_a * a - coef_b * b) / var_pop(y) AS r_squared
FROM fitted
