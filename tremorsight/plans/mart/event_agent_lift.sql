WITH newest AS (
    SELECT agent, hour_ts, last(views ORDER BY ingest_time, views) AS views
    FROM raw_api WHERE views IS NOT NULL GROUP BY project, article, access, agent, hour_ts
),
around AS (
    SELECT event_id, agent, total, hour_ts <= baseline_end AS pre
    FROM quakes
    JOIN (SELECT agent, hour_ts, sum(views) AS total FROM newest GROUP BY ALL)
      ON hour_ts BETWEEN window_start AND window_end
)
SELECT event_id, agent, avg(total) FILTER (pre) AS baseline_avg, avg(total) FILTER (NOT pre) AS response_avg,
       response_avg / nullif(baseline_avg, 0) AS lift,
       max(total) FILTER (NOT pre) >= baseline_avg + 3 * stddev_samp(total) FILTER (pre) AS spike_detected
FROM around
GROUP BY event_id, agent
HAVING count(DISTINCT pre) = 2
