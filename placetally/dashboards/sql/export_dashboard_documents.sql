SELECT country, window_start::DATE AS post_day, sum(post_count)::BIGINT AS post_count, max(post_count) AS peak_count,
       first(window_start ORDER BY post_count DESC, window_start) AS peak_start,
       string_agg(strftime(window_start, '%H:%M=') || post_count, ',' ORDER BY window_start) AS series
FROM current_results
GROUP BY 1, 2
