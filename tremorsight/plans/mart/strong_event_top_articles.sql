WITH around AS (
    SELECT event_id, project, article, hour_ts, views, hour_ts <= baseline_end AS pre
    FROM quakes JOIN counts ON hour_ts BETWEEN window_start AND window_end
    WHERE magnitude >= 6
),
sides AS (
    SELECT event_id, count(DISTINCT hour_ts) FILTER (pre) AS n_pre, count(DISTINCT hour_ts) FILTER (NOT pre) AS n_post
    FROM around GROUP BY ALL
),
pages AS (
    SELECT event_id, project, article, sum(if(pre, views, 0)) AS s_pre, sum(if(pre, 0, views)) AS s_post
    FROM around GROUP BY ALL
)
SELECT event_id,
       (row_number() OVER (
           PARTITION BY event_id ORDER BY s_post * n_pre - s_pre * n_post DESC, project, article))::INTEGER AS rank_no,
       project, article, s_pre / n_pre AS baseline_avg, s_post / n_post AS response_avg,
       response_avg - baseline_avg AS gain
FROM pages JOIN sides USING (event_id)
WHERE s_post * n_pre > s_pre * n_post
QUALIFY rank_no <= 20
