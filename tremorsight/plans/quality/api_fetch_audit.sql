WITH fetched AS (
    SELECT *, try_strptime(request_params ->> 'start', '%Y%m%d%H') AS start_ts,
           try_strptime(request_params ->> 'end', '%Y%m%d%H') AS end_ts, hour_ts BETWEEN start_ts AND end_ts AS asked
    FROM raw_api
)
SELECT project, article, access, agent, ingest_time, start_ts, end_ts,
       date_diff('hour', start_ts, end_ts) + 1 AS hours_requested,
       count(DISTINCT hour_ts) FILTER (asked) AS hours_returned,
       count(DISTINCT hour_ts) FILTER (asked AND views IS NOT NULL) AS hours_with_views,
       count(*) - hours_returned AS n_extra_rows, hours_with_views = hours_requested AS is_complete
FROM fetched
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
GROUP BY project, article, access, agent, ingest_time, start_ts, end_ts
