SELECT request_id, country_asked, count(record_time) AS match_count, min(record_time) AS first_match_at,
       max(record_time) AS last_match_at
FROM distinct_requests
LEFT JOIN (FROM decoded_results WHERE has_result_key)
  ON lower(country) = lower(country_asked) AND record_time >= started_at
 AND record_time < coalesce(ended_at, TIMESTAMP 'infinity')
GROUP BY ALL
