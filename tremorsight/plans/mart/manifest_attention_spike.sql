WITH timed AS (
    SELECT manifest_name, try_cast(doc ->> '$.event.event_time_utc' AS TIMESTAMP) AS event_time FROM manifest_documents
),
watched AS (
    SELECT unnest(['Tessaly_Ridge_earthquake', 'Earthquake', 'Valdoria', 'Seismology',
           'Orrin_Vale_County,_Valdoria']) AS title
),
hourly AS (
    SELECT manifest_name, title, hour_ts, hour_ts <= event_time - INTERVAL 1 HOUR AS pre,
           coalesce(sum(views) FILTER (project = 'en.pedia' AND article = title), 0)::BIGINT AS views
    FROM timed JOIN (SELECT DISTINCT * FROM manifest_entries) USING (manifest_name)
    JOIN parsed_lines USING (file_name), watched
    WHERE hour_ts IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT manifest_name, title AS article, count(*) FILTER (pre) AS baseline_hours,
       count(*) FILTER (NOT pre) AS response_hours,
       avg(views) FILTER (pre) AS baseline_avg, baseline_avg + 3 * stddev_samp(views) FILTER (pre) AS spike_threshold,
       max(views) FILTER (NOT pre) AS peak_views, peak_views >= spike_threshold AS spike_detected
FROM hourly
GROUP BY manifest_name, title
HAVING count(DISTINCT pre) = 2
