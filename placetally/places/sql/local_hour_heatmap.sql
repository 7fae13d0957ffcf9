WITH local_posts AS (
    SELECT country_name, event_time + to_minutes(utc_offset_minutes) AS local_time
    FROM counted_archive JOIN directory_entries USING (folded_place)
    WHERE country_name IS NOT NULL AND utc_offset_minutes IS NOT NULL
)
SELECT country_name, isodow(local_time)::INT AS local_weekday, hour(local_time)::INT AS local_hour,
       count(*) AS post_count, count(*) / sum(count(*)) OVER (PARTITION BY country_name) AS country_share
FROM local_posts
GROUP BY 1, 2, 3
