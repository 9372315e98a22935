SELECT article, hour_ts, views, n AS baseline_hours, s / n AS baseline_avg,
       s / n + 3 * sqrt((n * q - s * s) / (n * (n - 1))) AS spike_threshold
FROM spiking
