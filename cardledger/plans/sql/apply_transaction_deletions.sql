-- Loaded facts without the KEYs named in deletion requests.
SELECT f.* FROM loaded_facts f
WHERE NOT EXISTS (
    SELECT 1 FROM txn_deletions d
    WHERE d.transaction_time = f.transaction_time AND d.user_id = f.user_id AND d.card_index = f.card_index
)
