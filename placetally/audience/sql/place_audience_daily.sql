WITH visits AS (
    SELECT place, nullif(user_name, '') AS visitor, event_time::DATE AS post_day, count(*) AS posts
    FROM counted_archive
    GROUP BY ALL
), histories AS (
    SELECT *, list(post_day) OVER (PARTITION BY place, visitor) AS visit_days FROM visits
)
SELECT place, post_day, sum(posts)::BIGINT AS post_count, count(visitor) AS user_count,
       count(visitor) FILTER (post_day = list_min(visit_days)) AS new_users,
       count(visitor) FILTER (list_contains(visit_days, post_day - 1)) AS returning_users
FROM histories
GROUP BY ALL
