-- The input tables decoded, for the DuckDB statements of all packages. Times are UTC without a zone.
WITH post_texts AS (
    SELECT source, record_partition, record_offset, record_time AT TIME ZONE 'UTC' AS record_time,
           record_key, record_value, try(decode(record_value)) AS body
    FROM (SELECT 'topic' AS source, * FROM post_records UNION ALL SELECT 'skewed', * FROM skewed_post_records)
    UNION ALL BY NAME
    SELECT 'folder' AS source, line_text AS body FROM post_file_lines
), post_objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload
    FROM post_texts
), post_fields AS (
    SELECT *, payload ->> '$.user' AS user_name, payload ->> '$.place' AS place, payload ->> '$.msg' AS msg,
           payload ->> '$.creationTime' AS creation_time
    FROM post_objects
    UNION ALL BY NAME
    SELECT 'archive' AS source, * FROM post_archive
), timed_posts AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               creation_time, '[A-Za-z]{3} [A-Z][a-z]{2} \d\d ([01]\d|2[0-3]):\d\d:\d\d [+-]\d{4} \d{4}')
           THEN try_strptime(creation_time[5:], '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' END AS event_time
    FROM post_fields
), all_posts AS (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
           coalesce(place <> '' AND event_time IS NOT NULL, false) AS is_counted,
           regexp_replace(trim(lower(place), ' '), ' +', ' ', 'g') AS folded_place,
           list_distinct([lower(tag) FOR tag IN regexp_extract_all(msg, '#([\pL0-9_]+)', 1)]) AS hashtags,
           list_distinct(regexp_extract_all(msg, '@([A-Za-z0-9_]+)', 1)) AS mentions,
           regexp_extract_all(regexp_replace(lower(msg), 'https?://\S+|@\w+|&\w+;', ' ', 'g'),
                              '#?[\pL\pN_][\pL\pM\pN_]*') AS words
    FROM timed_posts
), topic_posts AS (
    SELECT * FROM all_posts WHERE source = 'topic'
), counted_posts AS (
    SELECT * FROM topic_posts WHERE is_counted
), counted_archive AS (
    SELECT * FROM all_posts WHERE source = 'archive' AND is_counted
), place_counts AS (
    SELECT place AS country, window_start, window_end, count(*) AS post_count FROM counted_posts GROUP BY ALL
), final_watermark AS (
    SELECT max(event_time) - INTERVAL 1 MINUTE FROM counted_posts
), closed_counts AS (
    SELECT * FROM place_counts WHERE window_end <= (FROM final_watermark)
), result_texts AS (
    SELECT record_partition, record_offset, record_time AT TIME ZONE 'UTC' AS record_time,
           record_key IS NOT DISTINCT FROM 'country_count'::BLOB AS has_result_key, try(decode(record_value)) AS body
    FROM result_records
), result_objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload
    FROM result_texts
), result_fields AS (
    SELECT *,
           CASE WHEN json_type(payload, '$.country') = 'VARCHAR' THEN payload ->> '$.country' END AS country,
           CASE WHEN json_type(payload, '$.count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(payload ->> '$.count' AS BIGINT) END AS post_count,
           [CASE WHEN regexp_full_match(bound, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)')
                 THEN try_cast(bound AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END
            FOR bound IN [payload ->> '$.time_period.start', payload ->> '$.time_period.end']] AS bounds
    FROM result_objects
), decoded_results AS (
    SELECT *, bounds[1] AS window_start, bounds[2] AS window_end,
           CASE WHEN NOT has_result_key THEN 'wrong_key'
                WHEN payload IS NULL THEN 'unreadable'
                WHEN coalesce(country, '') = '' THEN 'no_country'
                WHEN coalesce(post_count, 0) NOT BETWEEN 1 AND 2147483647 THEN 'bad_count'
                WHEN bounds[1] IS NULL OR bounds[2] IS NULL THEN 'bad_time'
                WHEN epoch_ms(bounds[1]) % 300000 <> 0 OR bounds[2] <> bounds[1] + INTERVAL 5 MINUTE THEN 'bad_window'
           END AS reason
    FROM result_fields
), valid_results AS (
    SELECT * FROM decoded_results WHERE reason IS NULL
), current_results AS (
    SELECT * FROM valid_results
    QUALIFY row_number() OVER (
        PARTITION BY country, window_start ORDER BY record_time DESC, record_partition DESC, record_offset DESC) = 1
), directory_entries AS (
    SELECT *, regexp_replace(trim(lower(place_name), ' '), ' +', ' ', 'g') AS folded_place
    FROM place_directory
    QUALIFY row_number() OVER (PARTITION BY folded_place ORDER BY place_id) = 1
), distinct_requests AS (
    SELECT DISTINCT request_id, coalesce(country, 'Velmora') AS country_asked,
           started_at AT TIME ZONE 'UTC' AS started_at, ended_at AT TIME ZONE 'UTC' AS ended_at
    FROM lookup_requests
)
