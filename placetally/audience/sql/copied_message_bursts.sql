SELECT date_trunc('hour', event_time) AS hour_start,
       regexp_replace(trim(lower(msg), ' '), ' +', ' ', 'g') AS folded_msg,
       count(*) AS post_count, count(DISTINCT user_name) AS user_count, count(DISTINCT place) AS place_count,
       min(event_time) AS first_post_at, max(event_time) AS last_post_at
FROM counted_posts
WHERE user_name <> '' AND folded_msg <> ''
GROUP BY 1, 2
HAVING user_count >= 3
