SELECT time_bucket(INTERVAL 5 MINUTE, record_time) AS arrival_start, count(*) AS record_count,
       count(*) FILTER (is_counted) AS counted_posts,
       count(*) FILTER (coalesce(octet_length(record_value), 0) = 0) AS no_value,
       count(*) FILTER (octet_length(record_value) > 0 AND payload IS NULL) AS unreadable,
       count(*) FILTER (payload IS NOT NULL AND coalesce(place, '') = '') AS no_place,
       count(*) FILTER (place <> '' AND coalesce(creation_time, '') = '') AS no_time,
       count(*) FILTER (place <> '' AND creation_time <> '' AND event_time IS NULL) AS bad_time,
       no_value + unreadable + no_time + bad_time > greatest(4, record_count / 10) AS is_degraded
FROM topic_posts
WHERE arrival_start + INTERVAL 6 MINUTE <= (SELECT max(record_time) FROM topic_posts)
GROUP BY 1
