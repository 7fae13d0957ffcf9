WITH uses AS (
    SELECT place, hour_start, hashtag, count(*) AS posts
    FROM (SELECT place, date_trunc('hour', event_time) AS hour_start, unnest(hashtags) AS hashtag FROM counted_posts)
    GROUP BY ALL
), compared AS (
    SELECT place, hour_start, hashtag, this.posts AS post_count, coalesce(earlier.posts, 0) AS previous_count
    FROM uses AS this
    LEFT JOIN (SELECT * REPLACE (hour_start + INTERVAL 1 HOUR AS hour_start) FROM uses) AS earlier
    USING (place, hour_start, hashtag)
)
SELECT place, hour_start,
       (row_number() OVER (
           PARTITION BY place, hour_start ORDER BY previous_count - post_count, hashtag))::INT AS rank_no,
       hashtag, post_count, previous_count
FROM compared
WHERE post_count >= 2 AND post_count > previous_count
QUALIFY rank_no <= 3
