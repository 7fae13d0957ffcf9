SELECT record_partition, record_offset, place, window_start,
       (epoch_us(record_time) - epoch_us(window_end + INTERVAL 1 MINUTE)) // 1000000 AS overdue_seconds
FROM counted_posts
WHERE record_time >= window_end + INTERVAL 1 MINUTE
