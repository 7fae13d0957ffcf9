WITH mentioning AS (
    SELECT record_partition, record_offset, user_name, place, event_time, unnest(mentions) AS mentioned
    FROM counted_posts
)
SELECT post.record_partition AS post_partition, post.record_offset AS post_offset,
       reply.record_partition AS reply_partition, reply.record_offset AS reply_offset,
       post.place AS post_place, reply.place AS reply_place,
       date_diff('second', post.event_time, reply.event_time) AS reply_seconds
FROM mentioning AS post
JOIN mentioning AS reply ON post.user_name = reply.mentioned AND post.mentioned = reply.user_name
WHERE post.user_name <> reply.user_name AND reply_seconds BETWEEN 1 AND 600
