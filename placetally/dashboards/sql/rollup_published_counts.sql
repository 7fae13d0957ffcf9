WITH periods AS (
    SELECT unnest(['hour', 'day', 'all']) AS grain,
           unnest([date_trunc('hour', window_start), date_trunc('day', window_start)::TIMESTAMP, NULL]) AS period_start,
           country, post_count
    FROM current_results
)
SELECT grain, period_start, country, sum(post_count)::BIGINT AS post_count, count(*) AS result_count
FROM periods
GROUP BY grain, period_start, ROLLUP (country)
