WITH RECURSIVE kept (article, views, step) AS (
    SELECT article, views, 0 FROM series
    UNION ALL
    SELECT article, views, step + 1
    FROM (SELECT *, coalesce(views > avg(views) OVER own + 3 * stddev_samp(views) OVER own, false) AS too_high
          FROM kept WINDOW own AS (PARTITION BY article))
    QUALIFY bool_or(too_high) OVER (PARTITION BY article) AND NOT too_high
)
SELECT article, max(count(*)) OVER own AS n_hours, count(*) AS n_kept, step::BIGINT AS n_rounds,
       avg(views) AS quiet_avg,
       stddev_samp(views) AS quiet_stddev, max(views) AS quiet_max
FROM kept
GROUP BY article, step
WINDOW own AS (PARTITION BY article)
QUALIFY step = max(step) OVER own
