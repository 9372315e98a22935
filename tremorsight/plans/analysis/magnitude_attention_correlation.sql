WITH ratios AS (
    SELECT magnitude, depth_km, max(views) FILTER (NOT pre) * count(*) FILTER (pre) / sum(views) FILTER (pre) AS ratio
    FROM region_around
    WHERE magnitude BETWEEN 0 AND 10
    GROUP BY event_id, magnitude, depth_km
    HAVING ratio IS NOT NULL AND sum(views) FILTER (pre) > 0
),
classed AS (
    SELECT 'all' AS depth_class, * FROM ratios
    UNION ALL SELECT if(depth_km < 70, 'shallow', 'deep'), * FROM ratios WHERE depth_km IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER by_size + count(*) OVER by_size) / 2 AS magnitude_rank,
           (rank() OVER by_ratio + count(*) OVER by_ratio) / 2 AS ratio_rank
    FROM classed
    WINDOW by_size AS (PARTITION BY depth_class ORDER BY magnitude),
           by_ratio AS (PARTITION BY depth_class ORDER BY ratio)
)
SELECT depth_class, count(*) AS n_events,
       CASE WHEN count(*) >= 3 THEN nullif(corr(magnitude, ratio), 'nan') END AS pearson,
       CASE WHEN count(*) >= 3 THEN nullif(corr(magnitude_rank, ratio_rank), 'nan') END AS spearman
FROM ranked
GROUP BY depth_class
