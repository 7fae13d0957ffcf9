SELECT country AS place, date_trunc('hour', window_start) AS hour_start, sum(post_count)::BIGINT AS post_count,
       count(*)::INT AS active_windows, max(post_count) AS peak_count,
       first(window_start ORDER BY post_count DESC, window_start) AS peak_start
FROM place_counts
WHERE date_trunc('hour', window_start) + INTERVAL 1 HOUR <= (FROM final_watermark)
GROUP BY 1, 2
