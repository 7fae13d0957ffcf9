WITH peaks AS (
    SELECT place AS country, max(posts) AS peak
    FROM (SELECT place, window_start, count(*) AS posts FROM counted_archive GROUP BY ALL)
    GROUP BY ALL
)
SELECT country AS place, window_start, post_count, coalesce(peak, 0) AS archive_peak
FROM closed_counts LEFT JOIN peaks USING (country)
WHERE post_count >= 3 AND post_count > coalesce(peak, 0)
