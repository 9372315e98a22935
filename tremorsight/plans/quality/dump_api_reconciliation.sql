WITH english AS (SELECT article, hour_ts, views AS counted FROM counts WHERE project = 'en.pedia'),
compared AS (
    SELECT *, abs(views - coalesce(counted, 0)) AS diff
    FROM series JOIN loaded_hours USING (hour_ts) LEFT JOIN english USING (article, hour_ts)
)
SELECT article, count(*) AS n_hours, count(*) FILTER (diff = 0) AS n_equal,
       count(*) FILTER (counted IS NULL AND views <> 0) AS n_absent, sum(views)::BIGINT AS api_views,
       coalesce(sum(counted), 0)::BIGINT AS dump_views, max(diff) AS max_abs_diff,
       first(hour_ts ORDER BY diff DESC, hour_ts) FILTER (diff > 0) AS worst_hour
FROM compared
GROUP BY article
