WITH hourly AS (
    SELECT CASE grouping(project, article) WHEN 0 THEN 'article' WHEN 1 THEN 'project' ELSE 'day' END AS grain,
           view_date, project, article, view_hour, sum(views)::BIGINT AS views
    FROM counts
    GROUP BY view_date, view_hour, ROLLUP (project, article)
)
SELECT grain, view_date, project, article, sum(views)::BIGINT AS total_views, count(*) AS n_hours,
       max(views) AS peak_views, first(view_hour ORDER BY views DESC, view_hour) AS peak_hour
FROM hourly
GROUP BY ALL
