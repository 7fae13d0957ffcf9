WITH fronts AS (
    SELECT place, window_end, max(event_time) OVER (
        ORDER BY epoch_us(record_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM counted_posts
)
SELECT allowance_minutes, (SELECT count(*) FROM fronts) AS counted_posts, count(place) AS late_posts,
       count(DISTINCT (place, window_end)) FILTER (place IS NOT NULL) AS groups_affected
FROM (SELECT unnest([0, 1, 5, 15, 60, 1440]) AS allowance_minutes)
LEFT JOIN fronts ON window_end <= front - to_minutes(allowance_minutes)
GROUP BY allowance_minutes
