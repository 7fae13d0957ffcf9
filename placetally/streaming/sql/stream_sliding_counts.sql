WITH slid AS (
    SELECT country, window_start - to_minutes(unnest([0, 5, 10])) AS window_start, post_count FROM place_counts
)
SELECT country, window_start, window_start + INTERVAL 15 MINUTE AS window_end, sum(post_count)::BIGINT AS post_count
FROM slid
WHERE window_start + INTERVAL 15 MINUTE <= (FROM final_watermark)
GROUP BY ALL
