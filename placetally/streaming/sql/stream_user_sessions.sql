WITH visits AS (
    SELECT user_name, event_time, place,
           event_time > lag(event_time) OVER (PARTITION BY user_name ORDER BY event_time) + INTERVAL 30 MINUTE AS starts
    FROM counted_posts
    WHERE user_name <> ''
), sittings AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_name ORDER BY event_time) AS sitting FROM visits
)
SELECT user_name, min(event_time) AS first_post_at, max(event_time) AS last_post_at, count(*) AS post_count,
       first(place ORDER BY event_time, place) AS first_place, last(place ORDER BY event_time, place) AS last_place
FROM sittings
GROUP BY user_name, sitting
HAVING last_post_at + INTERVAL 30 MINUTE <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM visits)
