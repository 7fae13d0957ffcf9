WITH bucketed AS (
    SELECT window_minutes, place,
           time_bucket(to_minutes(window_minutes), event_time, TIMESTAMP '1970-01-01') AS window_start
    FROM (SELECT unnest([1, 7, 60]) AS window_minutes, place, event_time FROM counted_posts)
)
SELECT window_minutes, place AS country, window_start, window_start + to_minutes(window_minutes) AS window_end,
       count(*) AS post_count
FROM bucketed
GROUP BY ALL
