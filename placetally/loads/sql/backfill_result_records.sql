SELECT place AS country, window_start, 'country_count' AS record_key,
       json_object('country', place, 'count', count(*), 'time_period', json_object(
           'start', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
           'end', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z')))::VARCHAR AS record_value
FROM counted_archive
GROUP BY place, window_start, window_end
