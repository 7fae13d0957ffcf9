SELECT record_partition, record_offset,
       CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'no_value'
            WHEN payload IS NULL THEN 'unreadable'
            WHEN coalesce(place, '') = '' THEN 'no_place'
            WHEN coalesce(creation_time, '') = '' THEN 'no_time'
            ELSE 'bad_time' END AS reason,
       octet_length(record_value) AS value_bytes
FROM topic_posts
WHERE NOT is_counted
