SELECT country, window_start, place_counts.post_count AS recount, current_results.post_count AS published_count,
       CASE WHEN published_count IS NULL THEN 'unpublished'
            WHEN recount IS NULL THEN 'unexpected'
            WHEN published_count < recount THEN 'too_low'
            WHEN published_count > recount THEN 'too_high'
            ELSE 'equal' END AS status
FROM place_counts FULL JOIN current_results USING (country, window_start)
WHERE window_start IN (SELECT window_start FROM place_counts INTERSECT SELECT window_start FROM current_results)
