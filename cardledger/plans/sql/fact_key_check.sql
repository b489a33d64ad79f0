-- KEY values of the loaded facts that repeat or have a NULL part.
SELECT transaction_time, user_id, card_index, count(*) AS rows
FROM loaded_facts
GROUP BY transaction_time, user_id, card_index
HAVING count(*) > 1 OR transaction_time IS NULL OR user_id IS NULL OR card_index IS NULL
