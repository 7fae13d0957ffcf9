WITH hourly AS (
    SELECT country, date_trunc('hour', window_start) AS hour_start, sum(post_count)::BIGINT AS posts
    FROM current_results
    GROUP BY ALL
), hours AS (
    SELECT country, post_day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT country, hour_start::DATE AS post_day FROM hourly)
), filled AS (
    SELECT country, hour_start, coalesce(posts, 0) AS post_count FROM hours LEFT JOIN hourly USING (country, hour_start)
)
SELECT *,
       (sum(post_count) OVER (PARTITION BY country, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_running_count,
       sum(post_count) OVER (PARTITION BY country ORDER BY hour_start RANGE INTERVAL 2 HOUR PRECEDING) / 3 AS mean_3h
FROM filled
