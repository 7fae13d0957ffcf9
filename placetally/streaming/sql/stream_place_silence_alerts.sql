WITH moments AS (
    SELECT place, event_time, count(*) AS posts,
           event_time > lag(event_time) OVER (PARTITION BY place ORDER BY event_time) + INTERVAL 25 MINUTE AS starts
    FROM counted_posts
    GROUP BY place, event_time
), spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY place ORDER BY event_time) AS spell FROM moments
)
SELECT place, max(event_time) + INTERVAL 25 MINUTE AS alert_at, min(event_time) AS active_since,
       sum(posts)::BIGINT AS post_count
FROM spells
GROUP BY place, spell
HAVING post_count >= 5 AND alert_at < (FROM final_watermark)
