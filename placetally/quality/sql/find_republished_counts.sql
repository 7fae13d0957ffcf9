WITH histories AS (
    SELECT country, window_start, list(post_count ORDER BY record_time, record_partition, record_offset) AS counts,
           (epoch_us(max(record_time)) - epoch_us(min(record_time))) / 1000000 AS settling_seconds
    FROM valid_results
    GROUP BY ALL
)
SELECT country, window_start, len(counts) AS times_published, counts[1] AS first_count, counts[-1] AS last_count,
       settling_seconds,
       CASE WHEN list_unique(counts) = 1 THEN 'resent' WHEN counts[-1] = list_max(counts) THEN 'raised'
            ELSE 'lowered' END AS change
FROM histories
WHERE len(counts) > 1
