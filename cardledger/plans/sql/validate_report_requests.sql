-- Each analyst request checked for exact YYYY-MM-DD real-date bounds.
WITH c AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(period_start AS DATE) END AS s,
           CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(period_end AS DATE) END AS e
    FROM report_requests
)
SELECT request_id,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN 'valid' ELSE 'rejected' END AS status,
       CASE WHEN s IS NULL THEN 'bad start' WHEN e IS NULL THEN 'bad end' END AS reason,
       s AS start_date, e AS end_date
FROM c
