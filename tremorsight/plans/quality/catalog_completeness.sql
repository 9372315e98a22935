WITH binned AS (
    SELECT raw_payload ->> '$.properties.net' AS network, floor(magnitude * 10 + 0.5) / 10 AS rounded
    FROM quakes WHERE magnitude BETWEEN 0 AND 10
),
counted AS (SELECT *, count(*) OVER (PARTITION BY network, rounded) AS n FROM binned),
limited AS (SELECT *, first(rounded) OVER (PARTITION BY network ORDER BY n DESC, rounded DESC) AS fullest FROM counted)
SELECT network, count(*) AS n_events, fullest AS complete_from_magnitude,
       count(*) FILTER (rounded >= fullest) AS n_complete,
       CASE WHEN n_complete >= 10 THEN log10(exp(1)) / (avg(rounded) FILTER (rounded >= fullest) - fullest + 0.05)
       END AS b_value
FROM limited
GROUP BY network, fullest
