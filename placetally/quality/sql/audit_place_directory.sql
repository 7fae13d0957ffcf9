WITH RECURSIVE reached(place_id, above_id) AS (
    SELECT place_id, parent_id FROM place_directory
    UNION
    SELECT reached.place_id, parent_id FROM reached JOIN place_directory ON place_directory.place_id = above_id
), named AS (
    SELECT *, regexp_replace(trim(lower(place_name), ' '), ' +', ' ', 'g') AS folded_place FROM place_directory
), judged AS (
    SELECT place_id, place_name, folded_place,
           [CASE WHEN parent_id NOT IN (SELECT place_id FROM place_directory) THEN 'unknown_parent' END,
            CASE WHEN place_id IN (SELECT place_id FROM reached WHERE place_id = above_id) THEN 'in_loop' END,
            CASE WHEN place_id NOT IN (SELECT place_id FROM directory_entries) THEN 'shadowed' END,
            CASE WHEN country_name IS NULL THEN 'no_country' END,
            CASE WHEN utc_offset_minutes IS NULL THEN 'no_utc_offset' END] AS faults
    FROM named
), posts AS (
    SELECT folded_place, count(*) AS post_count FROM counted_posts WHERE folded_place <> '' GROUP BY ALL
)
SELECT place_id, place_name, unnest(list_distinct(faults)) AS fault, coalesce(post_count, 0) AS post_count
FROM judged LEFT JOIN posts USING (folded_place)
