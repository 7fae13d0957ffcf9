SELECT country_name, window_start, window_end, count(*) AS post_count
FROM counted_posts LEFT JOIN directory_entries USING (folded_place)
WHERE window_end <= (FROM final_watermark)
GROUP BY ALL
