WITH anchor AS (
    SELECT hour_ts, sum(if(project = 'en.pedia' AND article = 'Earthquake', views, 0)) AS anchor_views
    FROM counts GROUP BY ALL
),
pages AS (
    SELECT project, article FROM counts
    WHERE (project, article) <> ('en.pedia', 'Earthquake')
    GROUP BY ALL HAVING count(*) >= 48
)
SELECT project, article, count(views) AS n_hours, sum(views)::BIGINT AS total_views,
       nullif(corr(coalesce(views, 0), anchor_views), 'nan') AS correlation
FROM (FROM pages, anchor) LEFT JOIN counts USING (project, article, hour_ts)
GROUP BY ALL
