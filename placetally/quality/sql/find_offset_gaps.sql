WITH positions AS (
    SELECT 'posts' AS topic_name, record_partition, record_offset, record_time FROM topic_posts
    UNION ALL
    SELECT 'results', record_partition, record_offset, record_time FROM result_texts
)
SELECT topic_name, record_partition, lag(record_offset) OVER in_order + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - lag(record_offset) OVER in_order - 1 AS missing_count,
       lag(record_time) OVER in_order AS time_before, record_time AS time_after
FROM positions
WINDOW in_order AS (PARTITION BY topic_name, record_partition ORDER BY record_offset)
QUALIFY missing_count > 0
