WITH unlisted AS (
    SELECT folded_place AS typed, count(*) AS post_count
    FROM counted_posts ANTI JOIN directory_entries USING (folded_place)
    WHERE folded_place <> ''
    GROUP BY ALL
), near AS (
    SELECT typed, place_id, place_name, country_name
    FROM unlisted JOIN directory_entries ON abs(length(typed) - length(folded_place)) <= 1
    WHERE length(typed) >= 6 AND (typed[:2] = folded_place[:2] OR typed[-2:] = folded_place[-2:])
      AND list_bool_or([typed[:n] = folded_place[:n]
                        AND (typed[n + 2:] IN (folded_place[n + 1:], folded_place[n + 2:])
                             OR typed[n + 1:] = folded_place[n + 2:])
                        FOR n IN range(length(typed) + 1)])
)
SELECT typed AS folded_place, post_count, place_id, place_name, country_name
FROM unlisted LEFT JOIN near USING (typed)
QUALIFY row_number() OVER (PARTITION BY typed ORDER BY place_id) = 1
