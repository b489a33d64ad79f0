-- References to users or cards missing from the parent export, per reference.
SELECT 'card_user' AS check_name, user_id, card_index, count(*) AS rows
FROM card_register c
WHERE NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.user_id = c.user_id)
GROUP BY user_id, card_index
UNION ALL
SELECT 'txn_card', user_id, card_index, count(*)
FROM staged_txns s
WHERE user_id IS NOT NULL AND card_index IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_register c WHERE c.user_id = s.user_id AND c.card_index = s.card_index)
GROUP BY user_id, card_index
UNION ALL
SELECT 'txn_user', user_id, card_index, count(*)
FROM staged_txns s
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cardholders h WHERE h.user_id = s.user_id)
GROUP BY user_id, card_index
