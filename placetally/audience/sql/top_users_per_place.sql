SELECT place, (row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, user_name))::INT AS rank_no, user_name,
       count(*) AS post_count, count(*) / sum(count(*)) OVER (PARTITION BY place) AS place_share,
       max(event_time) AS last_post_at
FROM counted_archive
WHERE user_name <> ''
GROUP BY place, user_name
QUALIFY rank_no <= 3
