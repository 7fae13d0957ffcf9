WITH daily AS (
    SELECT country, window_start::DATE AS post_day, sum(post_count)::BIGINT AS post_count
    FROM current_results
    GROUP BY ALL
)
SELECT today.*, coalesce(yesterday.post_count, 0) AS day_before_count,
       coalesce(last_week.post_count, 0) AS week_before_count, today.post_count / last_week.post_count AS week_ratio
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.country = today.country AND yesterday.post_day = today.post_day - 1
LEFT JOIN daily AS last_week ON last_week.country = today.country AND last_week.post_day = today.post_day - 7
