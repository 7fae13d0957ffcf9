WITH leads AS (
    SELECT *, ceil((epoch_us(event_time) - epoch_us(record_time))::DECIMAL(30, 0) * 0.000001)::BIGINT AS lead
    FROM all_posts
    WHERE source = 'skewed' AND user_name <> '' AND event_time IS NOT NULL
), judged AS (
    SELECT *, list_sort(list(lead) OVER (PARTITION BY user_name, record_time::DATE)) AS leads FROM leads
)
SELECT record_partition, record_offset, user_name, place, leads[len(leads) // 2 + 1] AS clock_error_seconds,
       make_timestamp(epoch_us(event_time) - clock_error_seconds * 1000000) AS corrected_time
FROM judged
WHERE abs(clock_error_seconds) > 60
  AND len([other FOR other IN leads IF abs(other - leads[len(leads) // 2 + 1]) <= 60]) >= 3
  AND abs(lead - clock_error_seconds) < abs(lead) AND lead - clock_error_seconds <= 60
