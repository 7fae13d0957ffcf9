WITH judged AS (
    SELECT place, window_start, user_name,
           user_name <> '' AND count(*) OVER (PARTITION BY user_name, window_start) > 10 AS floods
    FROM counted_posts
)
SELECT place, window_start, count(*) AS post_count, count(*) FILTER (floods) AS flood_posts,
       count(DISTINCT user_name) FILTER (floods) AS flooders, post_count - flood_posts AS clean_count
FROM judged
GROUP BY place, window_start
