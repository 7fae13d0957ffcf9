SELECT 'country_count' AS record_key, country,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z') AS period_start,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') AS period_end, post_count
FROM closed_counts
