WITH holes AS (
    SELECT window_end AS outage_start, lead(window_start) OVER (ORDER BY window_start) AS outage_end
    FROM (SELECT DISTINCT window_start, window_end FROM valid_results)
)
SELECT outage_start, outage_end, date_diff('minute', outage_start, outage_end) // 5 AS missing_windows,
       count(event_time) AS archived_posts
FROM holes LEFT JOIN counted_archive ON event_time >= outage_start AND event_time < outage_end
WHERE outage_end >= outage_start + INTERVAL 15 MINUTE
GROUP BY ALL
