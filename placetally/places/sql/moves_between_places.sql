WITH steps AS (
    SELECT user_name, lag(folded_place) OVER in_order AS from_place, folded_place AS to_place,
           date_diff('second', lag(event_time) OVER in_order, event_time) AS seconds
    FROM counted_archive
    WHERE user_name <> '' AND folded_place <> ''
    WINDOW in_order AS (PARTITION BY user_name ORDER BY event_time, folded_place)
)
SELECT from_place, to_place, count(*) AS move_count, count(DISTINCT user_name) AS user_count,
       median(seconds) AS median_seconds
FROM steps
WHERE from_place <> to_place AND seconds <= 86400
GROUP BY ALL
