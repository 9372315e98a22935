WITH daily AS (SELECT view_date, project, article, sum(views)::BIGINT AS daily_views FROM counts GROUP BY ALL),
ranked AS (
    SELECT view_date, project, (row_number() OVER (chart ORDER BY daily_views DESC, article))::INTEGER AS rank_no,
           article, daily_views, daily_views / nullif(sum(daily_views) OVER chart, 0) AS view_share
    FROM daily
    WINDOW chart AS (PARTITION BY view_date, project)
)
SELECT today.*, yesterday.rank_no AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday
  ON yesterday.project = today.project AND yesterday.article = today.article
 AND yesterday.view_date = today.view_date - 1
WHERE today.rank_no <= 10
