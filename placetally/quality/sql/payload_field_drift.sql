WITH objects AS (
    SELECT record_time::DATE AS arrival_day, payload, count(*) OVER (PARTITION BY arrival_day) AS day_records
    FROM topic_posts
    WHERE payload IS NOT NULL
), fields AS (
    SELECT arrival_day, day_records, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM objects
)
SELECT arrival_day, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(*) / max(day_records) AS day_share,
       field_name IN ('user', 'place', 'msg', 'creationTime') AS in_schema
FROM fields
GROUP BY ALL
