WITH pasted AS (
    SELECT record_partition, record_offset, unnest(regexp_extract(
        body,
        '(?s)^\{ "country":"(.+)", "count":(\d{1,18}), "time_period":\{'
        || '"start":"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d))",'
        || '"end":"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d))"\}\}$',
        ['country', 'digits', 'period_start', 'period_end']))
    FROM decoded_results
    WHERE reason = 'unreadable'
)
SELECT record_partition, record_offset, country, try_cast(digits AS BIGINT) AS post_count,
       try_cast(period_start AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS window_start,
       try_cast(period_end AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS window_end
FROM pasted
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
