WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_time NULLS FIRST, user_name NULLS FIRST, place NULLS FIRST,
                                          msg NULLS FIRST, creation_time NULLS FIRST) - 1 AS number
    FROM all_posts
    WHERE source = 'archive'
)
SELECT number % 8 AS record_partition, number // 8 AS record_offset, user_name, place, msg, creation_time FROM numbered
