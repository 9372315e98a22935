WITH phases (phase_no, phase, filled) AS (
    VALUES (1, 'create', false), (2, 'load', true), (3, 'create_again', true), (4, 'reset', false), (5, 'reload', true)
)
SELECT phase_no, phase, count(views) AS n_rows, count(DISTINCT view_date) AS n_dates,
       coalesce(sum(views), 0)::BIGINT AS total_views
FROM phases LEFT JOIN dump_pageviews ON filled
GROUP BY ALL
