WITH arrivals AS (
    SELECT date_trunc('hour', record_time) AS hour_start, record_partition, octet_length(record_value) AS bytes,
           count(record_key) OVER (PARTITION BY hour_start, record_partition, record_key) AS key_records,
           count(*) OVER (PARTITION BY hour_start) AS hour_records
    FROM topic_posts
)
SELECT hour_start, record_partition, count(*) AS record_count, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
       count(*) / max(hour_records) AS hour_share, max(key_records) AS top_key_records
FROM arrivals
GROUP BY ALL
