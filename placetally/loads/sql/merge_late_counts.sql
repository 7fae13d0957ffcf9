WITH arrivals AS (
    SELECT place, window_start, record_time::DATE AS arrival_day,
           min(record_time::DATE) OVER (PARTITION BY place, window_start) AS first_loaded
    FROM counted_posts
)
SELECT place AS country, window_start, count(*) AS post_count, first_loaded, max(arrival_day) AS last_changed,
       count(*) FILTER (arrival_day > first_loaded) AS added_later
FROM arrivals
GROUP BY ALL
