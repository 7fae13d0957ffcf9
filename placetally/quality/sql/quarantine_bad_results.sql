SELECT record_partition, record_offset, reason FROM decoded_results WHERE reason IS NOT NULL
