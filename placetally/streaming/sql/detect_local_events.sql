WITH RECURSIVE walks AS (
    SELECT place_id AS start_id, [place_id] AS visited, place_name, place_kind, parent_id FROM place_directory
    UNION ALL
    SELECT start_id, list_append(visited, parent.place_id), parent.place_name, parent.place_kind, parent.parent_id
    FROM walks JOIN place_directory AS parent ON parent.place_id = walks.parent_id
    WHERE walks.place_kind IS DISTINCT FROM 'city' AND NOT list_contains(visited, parent.place_id)
), cities AS (
    SELECT start_id AS place_id, place_name AS city FROM walks WHERE place_kind = 'city'
), messages AS (
    SELECT {area: coalesce(city, place_name, folded_place), country_name: country_name} AS spot,
           epoch(window_start)::BIGINT // 300 AS window_no, user_name, msg,
           any_value(list_distinct(words)) AS terms, count(*) AS posts
    FROM counted_posts LEFT JOIN directory_entries USING (folded_place) LEFT JOIN cities USING (place_id)
    WHERE user_name <> '' AND folded_place <> ''
      AND window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM counted_posts WHERE user_name <> '')
    GROUP BY 1, 2, 3, 4
), uses AS (
    SELECT *, unnest(terms) AS term FROM messages
), feed AS (
    SELECT window_no, count(*) AS feed_now, 12 + coalesce(sum(count(*) - 1) OVER earlier, 0) AS feed_usual,
           count(*) OVER earlier > 0 AS has_history, count(DISTINCT spot) - 1 AS others
    FROM messages
    GROUP BY window_no
    WINDOW earlier AS (ORDER BY window_no RANGE BETWEEN 24 PRECEDING AND 13 PRECEDING)
), usage AS (
    SELECT spot, term, window_no, count(*) AS used, 12 + coalesce(sum(count(*) - 1) OVER earlier, 0) AS usual
    FROM uses
    GROUP BY spot, term, window_no
    HAVING count(*) > 1
    WINDOW earlier AS (PARTITION BY spot, term ORDER BY window_no RANGE BETWEEN 24 PRECEDING AND 13 PRECEDING)
), shares AS (
    SELECT spot, term, window_no, area_messages,
           sum(count(*) / area_messages) OVER (PARTITION BY term, window_no) - count(*) / area_messages AS elsewhere
    FROM uses JOIN (SELECT spot, window_no, count(*) AS area_messages FROM messages GROUP BY ALL) USING (spot, window_no)
    GROUP BY spot, term, window_no, area_messages
), assigned AS (
    SELECT *, greatest(5, 8 * if(has_history, usual * (feed_now - used + 1) / feed_usual,
                                 greatest(round(elsewhere / others, 6), 1 / 32) * area_messages + 1)) AS users_needed
    FROM uses JOIN usage USING (spot, term, window_no) JOIN shares USING (spot, term, window_no)
    JOIN feed USING (window_no)
    WHERE used >= users_needed AND (has_history OR others > 0)
    QUALIFY row_number() OVER (PARTITION BY spot, window_no, user_name, msg ORDER BY used DESC, term) = 1
), runs AS (
    SELECT spot, term, make_timestamp(window_no * 300000000) AS window_start,
           sum(posts)::BIGINT AS new_posts, count(DISTINCT user_name) AS new_users,
           window_no - row_number() OVER (PARTITION BY spot, term ORDER BY window_no) AS run
    FROM assigned
    GROUP BY spot, term, window_no
    HAVING new_users >= max(users_needed)
)
SELECT spot.area, spot.country_name, term, min(window_start) OVER so_far AS started_at,
       window_start + INTERVAL 5 MINUTE AS reported_at, (row_number() OVER so_far)::INT AS report_no,
       new_posts, new_users, (sum(new_posts) OVER so_far)::BIGINT AS post_count,
       count(*) OVER (PARTITION BY term, window_start) - 1 AS other_areas
FROM runs
WINDOW so_far AS (PARTITION BY spot, term, run ORDER BY window_start)
