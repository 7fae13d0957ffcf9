WITH RECURSIVE nesting(place_id, enclosing_id) AS (
    SELECT place_id, place_id FROM place_directory
    UNION
    SELECT nesting.place_id, parent.place_id
    FROM nesting
    JOIN place_directory AS child ON child.place_id = nesting.enclosing_id
    JOIN place_directory AS parent ON parent.place_id = child.parent_id
), own AS (
    SELECT place_id, count(*) AS posts FROM counted_posts JOIN directory_entries USING (folded_place) GROUP BY ALL
), depths AS (
    SELECT place_id, (count(*) - 1)::INT AS ancestor_count FROM nesting GROUP BY ALL
), totals AS (
    SELECT enclosing_id AS place_id, coalesce(sum(posts), 0)::BIGINT AS total_posts
    FROM nesting LEFT JOIN own USING (place_id)
    GROUP BY enclosing_id
)
SELECT place_id, place_name, ancestor_count, coalesce(posts, 0) AS own_posts, total_posts
FROM place_directory JOIN depths USING (place_id) JOIN totals USING (place_id) LEFT JOIN own USING (place_id)
