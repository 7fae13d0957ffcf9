WITH published AS (
    SELECT lower(country) AS suggested_country, count(*) AS suggested_records,
           regexp_replace(trim(lower(country), ' '), ' +', ' ', 'g') AS known
    FROM decoded_results
    WHERE has_result_key AND country IS NOT NULL
    GROUP BY ALL
), unanswered AS (
    SELECT country_asked, count(*) AS request_count,
           regexp_replace(trim(lower(country_asked), ' '), ' +', ' ', 'g') AS typed
    FROM distinct_requests ANTI JOIN published ON lower(country_asked) = suggested_country
    GROUP BY ALL
), near AS (
    SELECT country_asked, suggested_country, (typed <> known)::INT AS edits, suggested_records
    FROM unanswered JOIN published ON abs(length(typed) - length(known)) <= 1
    WHERE typed = known
       OR length(typed) >= 6
          AND list_bool_or([typed[:n] = known[:n]
                            AND (typed[n + 2:] IN (known[n + 1:], known[n + 2:]) OR typed[n + 1:] = known[n + 2:])
                            FOR n IN range(length(typed) + 1)])
)
SELECT country_asked, request_count, suggested_country, edits, suggested_records
FROM unanswered LEFT JOIN near USING (country_asked)
QUALIFY row_number() OVER (PARTITION BY country_asked ORDER BY edits, suggested_records DESC, suggested_country) = 1
