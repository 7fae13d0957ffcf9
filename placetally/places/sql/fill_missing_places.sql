SELECT post.record_partition, post.record_offset, post.user_name, post.event_time, seen.place AS filled_place,
       seen.event_time AS place_seen_at
FROM (FROM topic_posts WHERE user_name <> '' AND event_time IS NOT NULL AND NOT is_counted) AS post
LEFT JOIN counted_posts AS seen
  ON seen.user_name = post.user_name AND seen.event_time BETWEEN post.event_time - INTERVAL 24 HOUR AND post.event_time
QUALIFY row_number() OVER (
    PARTITION BY post.record_partition, post.record_offset ORDER BY seen.event_time DESC, seen.place) = 1
