WITH marked AS (
    SELECT 'seismic_events' AS source_table, ingest_time::DATE AS load_date, updated_time AS marked FROM raw_events
    UNION ALL SELECT 'api_pageviews', ingest_time::DATE, hour_ts FROM raw_api
),
marks AS (
    SELECT source_table, load_date,
           (SELECT max(marked) FROM marked AS earlier
            WHERE earlier.source_table = loads.source_table AND earlier.load_date < loads.load_date) AS high_water
    FROM (SELECT DISTINCT source_table, load_date FROM marked) AS loads
)
SELECT source_table, load_date, high_water, count(*) AS n_rows, count(*) - count(marked) AS n_null,
       count(*) FILTER (marked < high_water) AS n_below, count(*) FILTER (marked = high_water) AS n_at_mark,
       max((epoch_us(high_water) - epoch_us(marked)) // 1000000) FILTER (marked < high_water) AS max_late_seconds
FROM marked JOIN marks USING (source_table, load_date)
GROUP BY ALL
