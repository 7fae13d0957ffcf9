WITH distinct_posts AS (
    SELECT DISTINCT user_name, place, msg, creation_time, event_time, window_start, window_end
    FROM all_posts
    WHERE source IN ('topic', 'folder') AND is_counted
)
SELECT place AS country, window_start, window_end, count(*) AS post_count
FROM distinct_posts
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM distinct_posts)
GROUP BY ALL
