WITH placed AS (
    SELECT event_id, magnitude, region AS article, date_trunc('hour', event_time) AS hour_ts FROM quakes
    WHERE event_time IS NOT NULL AND place_description IS NOT NULL
),
quake_hours AS (SELECT DISTINCT article, hour_ts, true AS has_quake FROM placed),
figures AS (
    SELECT article, hour_ts, count(views) OVER past AS n, sum(views) OVER past AS s,
           sum(views::HUGEINT * views) OVER past AS q,
           max(views) OVER (hours RANGE BETWEEN CURRENT ROW AND INTERVAL 6 HOUR FOLLOWING) AS peak,
           count(has_quake) OVER (hours RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 6 HOUR FOLLOWING) AS near
    FROM (FROM series SEMI JOIN placed USING (article)) FULL JOIN quake_hours USING (article, hour_ts)
    WINDOW hours AS (PARTITION BY article ORDER BY hour_ts), past AS (
        PARTITION BY article ORDER BY hour_ts RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
),
scored AS (
    SELECT *, CASE WHEN peak IS NULL THEN 'no_views' WHEN n < 48 THEN 'short_baseline'
                   WHEN n * q = s * s THEN 'flat_baseline' END AS untestable,
           CASE WHEN untestable IS NULL THEN ((peak * n - s) / n) / sqrt((n * q - s * s) / (n * (n - 1))) END AS score
    FROM figures
),
trials AS (FROM scored WHERE near = 0 AND score IS NOT NULL),
own AS (
    SELECT event_id, article, magnitude, score, untestable, CASE WHEN score IS NOT NULL THEN
           (SELECT count(*) FROM trials WHERE trials.article = placed.article) < 2000 END AS pooled
    FROM placed JOIN scored USING (article, hour_ts)
),
tests AS (
    SELECT event_id, count(*) AS n, (count(*) FILTER (trials.score >= own.score) + 1) / (count(*) + 1) AS p_value
    FROM own JOIN trials ON pooled OR NOT pooled AND trials.article = own.article
    GROUP BY ALL
),
rates AS (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS rate FROM tests),
findings AS (SELECT *, min(rate) OVER (ORDER BY p_value DESC) AS q_value FROM rates)
SELECT event_id, article, magnitude, score, pooled, CASE WHEN score IS NOT NULL THEN coalesce(n, 0) END AS n_trials,
       p_value, q_value, coalesce(untestable, CASE WHEN n IS NULL THEN 'no_trials' END) AS untestable
FROM own LEFT JOIN findings USING (event_id)
