WITH firsts AS (
    SELECT country, window_start, (epoch_us(min(record_time)) - epoch_us(window_end)) / 1000000 AS delay
    FROM valid_results
    GROUP BY country, window_start, window_end
)
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS result_count,
       count(*) FILTER (delay < 0) AS early_results, count(*) FILTER (delay > 300) AS overdue_results,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM firsts
GROUP BY ALL
