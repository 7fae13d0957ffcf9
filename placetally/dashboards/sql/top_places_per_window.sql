WITH ranked AS (
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY post_count DESC, country))::INT AS rank_no,
           country, post_count, post_count / sum(post_count) OVER (PARTITION BY window_start) AS window_share
    FROM current_results
)
SELECT this.*, earlier.rank_no AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
  ON earlier.country = this.country AND earlier.window_start = this.window_start - INTERVAL 5 MINUTE
WHERE this.rank_no <= 5
