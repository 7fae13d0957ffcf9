SELECT country,
       strftime(window_start + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.000+08:00') AS period_start,
       strftime(window_end + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.000+08:00') AS period_end, post_count
FROM closed_counts
WHERE lower(country) = 'velmora'
