-- Fraud findings of every report period, stamped 2019-02-01. Each use looks at its card's uses of the next 24 hours.
WITH uses AS (
    SELECT kind, coalesce(period, request_id::VARCHAR) AS label, user_id, card_index, merchant_city AS city,
           transaction_time AS moment, period, request_id
    FROM report_periods, loaded_facts
    WHERE merchant_city != 'ONLINE' AND transaction_time > p_start AND p_end > transaction_time
),
outlook AS (
    SELECT *, list({'moment': moment, 'city': city}) OVER (
        PARTITION BY kind, label, user_id, card_index ORDER BY moment
        RANGE BETWEEN CURRENT ROW AND INTERVAL 24 HOURS FOLLOWING
    ) AS ahead
    FROM uses
),
first_expiry AS (SELECT user_id, card_index, min(expires) AS expired_from FROM card_expiry_dates GROUP BY ALL),
findings AS (
    SELECT kind, period, request_id, user_id, 'different cities' AS fraud_type,
           list_max([x.moment FOR x IN ahead IF x.city != city]) AS fraud_dt
    FROM outlook
    UNION ALL
    SELECT kind, period, request_id, user_id, 'expired card', max(moment) FILTER (moment > expired_from)
    FROM uses NATURAL JOIN first_expiry GROUP BY ALL
)
SELECT DISTINCT kind, period, request_id, fraud_dt, user_id AS client_id, fraud_type,
       TIMESTAMP '2019-02-01 00:00:00' AS report_dt
FROM findings WHERE fraud_dt IS NOT NULL
