SELECT record_partition, record_offset, body AS result_json
FROM decoded_results
WHERE has_result_key AND lower(country) = 'velmora'
