WITH fronts AS (
    SELECT event_time AS front, min(min(record_time)) OVER (ORDER BY event_time DESC) AS closed_at
    FROM counted_posts
    GROUP BY event_time
), lifetimes AS (
    SELECT opened_at, closed_at
    FROM (SELECT window_end + INTERVAL 1 MINUTE AS deadline, min(record_time) AS opened_at
          FROM counted_posts
          GROUP BY place, window_end)
    ASOF LEFT JOIN fronts ON deadline <= front
    WHERE (opened_at > closed_at) IS NOT TRUE
), minutes AS (
    SELECT date_trunc('minute', moment) AS minute, count(*) FILTER (step = 1) AS opened,
           count(*) FILTER (step = -1) AS closed, sum(sum(step)) OVER (ORDER BY minute) AS held
    FROM (SELECT opened_at AS moment, 1 AS step FROM lifetimes UNION ALL SELECT closed_at, -1 FROM lifetimes)
    WHERE moment IS NOT NULL
    GROUP BY 1
)
SELECT date_trunc('hour', minute) AS hour_start, sum(opened)::BIGINT AS opened_groups,
       sum(closed)::BIGINT AS closed_groups, max(greatest(held, held - opened + closed))::BIGINT AS peak_open_groups
FROM minutes
GROUP BY 1
