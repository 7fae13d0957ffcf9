SELECT request_id, country, window_start, post_count, record_time AS published_at
FROM distinct_requests
LEFT JOIN valid_results ON lower(country) = lower(country_asked) AND record_time <= started_at
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY window_start DESC, record_time DESC, record_partition DESC, record_offset DESC) = 1
