WITH site AS (SELECT hour_ts, sum(views) AS site_views FROM series GROUP BY ALL)
SELECT event_id, article, avg(views) FILTER (NOT pre) / nullif(avg(views) FILTER (pre), 0) AS article_ratio,
       avg(site_views - views) FILTER (NOT pre) / nullif(avg(site_views - views) FILTER (pre), 0) AS control_ratio,
       article_ratio / nullif(control_ratio, 0) AS adjusted_lift
FROM region_around JOIN site USING (hour_ts)
GROUP BY event_id, article
HAVING count(DISTINCT pre) = 2
