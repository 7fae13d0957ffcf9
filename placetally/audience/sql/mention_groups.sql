WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (SELECT user_name AS author, unnest(mentions) AS mentioned FROM topic_posts)
    WHERE author <> mentioned
), mutual AS (
    FROM links INTERSECT SELECT mentioned, author FROM links
), labels(user_name, label) AS (
    SELECT author, author FROM mutual GROUP BY author HAVING author < min(mentioned)
    UNION
    SELECT mentioned, label FROM labels JOIN mutual ON author = user_name WHERE label < mentioned
), members AS (
    SELECT user_name, min(label) AS group_name FROM labels GROUP BY ALL
), main_places AS (
    SELECT group_name, first(place ORDER BY posts DESC, place) AS main_place
    FROM (SELECT group_name, place, count(*) AS posts FROM members JOIN counted_posts USING (user_name) GROUP BY ALL)
    GROUP BY ALL
)
SELECT user_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, main_place
FROM members LEFT JOIN main_places USING (group_name)
