WITH scores AS (
    SELECT magnitude, avg(views) FILTER (pre) AS mean, stddev_samp(views) FILTER (pre) AS sd,
           max(views) FILTER (NOT pre) AS peak
    FROM totals_around
    GROUP BY event_id, magnitude
    HAVING least(count(*) FILTER (pre), count(*) FILTER (NOT pre)) >= 48
)
SELECT floor(magnitude)::BIGINT AS magnitude_band, count(*) AS n_events,
       count(*) FILTER (peak >= mean + 3 * sd) AS n_spikes,
       n_spikes / n_events AS spike_rate, median(peak / mean) FILTER (mean > 0) AS median_peak_ratio
FROM scores
GROUP BY magnitude_band
