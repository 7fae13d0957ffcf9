SELECT lag(record_time) OVER (ORDER BY record_time) AS silence_start, record_time AS silence_end,
       (epoch_us(record_time) - epoch_us(silence_start)) // 1000000 AS silence_seconds,
       silence_seconds >= 1500 AS stops_job
FROM topic_posts
QUALIFY silence_seconds >= 300
