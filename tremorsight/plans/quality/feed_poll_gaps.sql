WITH polls AS (
    SELECT doc ->> '$.metadata.url' AS feed_url, timezone('UTC', fetched_at) AS fetched_at, count(*) AS n_copies,
           max(json_array_length(doc, '$.features'))::BIGINT AS n_features
    FROM (SELECT fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_snapshots)
    WHERE feed_url IS NOT NULL AND json_type(doc, '$.features') = 'ARRAY'
    GROUP BY ALL
)
SELECT *, lag(fetched_at) OVER (PARTITION BY feed_url ORDER BY fetched_at) AS previous_poll,
       (epoch_us(fetched_at) - epoch_us(previous_poll)) // 1000000 AS gap_seconds,
       greatest(gap_seconds - 24 * 3600, 0) AS unseen_seconds
FROM polls
