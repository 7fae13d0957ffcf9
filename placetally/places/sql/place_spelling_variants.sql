SELECT place, folded_place, count(*) AS post_count, (sum(count(*)) OVER alike)::BIGINT AS folded_count,
       first_value(place) OVER (alike ORDER BY count(*) DESC, place) AS main_spelling
FROM counted_posts
WHERE folded_place <> ''
GROUP BY place, folded_place
WINDOW alike AS (PARTITION BY folded_place)
QUALIFY count(*) OVER alike >= 2
