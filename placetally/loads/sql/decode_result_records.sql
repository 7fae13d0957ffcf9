SELECT record_partition, record_offset, country, post_count, window_start, window_end
FROM decoded_results
WHERE has_result_key
