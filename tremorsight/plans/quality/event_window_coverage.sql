WITH nearby AS (
    SELECT *, date_trunc('hour', event_time) + to_hours(unnest(generate_series(-72, 72))) AS hour_ts FROM quakes
),
flagged AS (
    SELECT event_id, hour_ts <= baseline_end AS pre, n_rows IS NOT NULL AS seen,
           count(n_rows) OVER (PARTITION BY event_id ORDER BY hour_ts) AS stretch
    FROM nearby LEFT JOIN totals USING (hour_ts)
    WHERE hour_ts BETWEEN window_start AND window_end
),
figures AS (
    SELECT event_id, count(*) FILTER (seen AND pre) AS baseline_hours,
           count(*) FILTER (seen AND NOT pre) AS response_hours,
           count(*) FILTER (NOT seen) AS missing_hours, max(gap) AS longest_gap_hours
    FROM (SELECT *, count(*) FILTER (NOT seen) OVER (PARTITION BY event_id, stretch) AS gap FROM flagged)
    GROUP BY event_id
)
SELECT event_id, baseline_hours, response_hours, missing_hours, longest_gap_hours,
       CASE WHEN event_time IS NULL THEN 'no_time' WHEN baseline_hours + response_hours = 0 THEN 'no_hours'
            WHEN baseline_hours = 0 THEN 'no_baseline' WHEN response_hours = 0 THEN 'no_response'
            WHEN least(baseline_hours, response_hours) < 48 THEN 'incomplete' ELSE 'complete' END AS verdict
FROM quakes LEFT JOIN figures USING (event_id)
