WITH baselines AS (SELECT event_id, avg(views) FILTER (pre) AS mean FROM totals_around GROUP BY ALL)
SELECT event_id, hour_ts::DATE AS view_date, (hour_ts::DATE - event_time::DATE)::INTEGER AS days_from_event,
       count(*) AS n_hours, sum(views)::BIGINT AS total_views, max(views) AS peak_views,
       avg(views) / nullif(any_value(mean), 0) AS ratio_to_baseline
FROM totals_around JOIN baselines USING (event_id)
GROUP BY ALL
