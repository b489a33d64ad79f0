-- Report periods: the year 2018, its twelve months and every valid analyst request.
SELECT 'month' AS kind, strftime(m, '%Y-%m') AS period, NULL::BIGINT AS request_id,
       m::TIMESTAMP AS p_start, (m + INTERVAL 1 MONTH)::TIMESTAMP AS p_end
FROM (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2018-12-01', INTERVAL 1 MONTH)) AS m)
UNION ALL
SELECT 'year', '2018', NULL, TIMESTAMP '2018-01-01 00:00:00', TIMESTAMP '2019-01-01 00:00:00'
UNION ALL
SELECT 'request', NULL, request_id, period_start::DATE::TIMESTAMP, period_end::DATE::TIMESTAMP
FROM report_requests
WHERE regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period_start AS DATE) IS NOT NULL
  AND regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(period_end AS DATE) IS NOT NULL
