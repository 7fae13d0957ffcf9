SELECT country, window_start, post_count, median(post_count) OVER recent AS baseline,
       post_count / baseline AS spike_ratio
FROM current_results
WINDOW recent AS (PARTITION BY country ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 12 AND post_count >= 10 AND post_count >= 3 * baseline
