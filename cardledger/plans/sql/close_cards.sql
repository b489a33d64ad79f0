-- Each requested close: closed, blocked by stored facts, or unknown card.
WITH req AS (SELECT DISTINCT user_id, card_index FROM card_changes WHERE action = 'close')
SELECT r.user_id, r.card_index,
       CASE WHEN c.user_id IS NULL THEN 'unknown'
            WHEN EXISTS (SELECT 1 FROM loaded_facts f WHERE f.user_id = r.user_id AND f.card_index = r.card_index) THEN 'blocked'
            ELSE 'closed' END AS outcome
FROM req r LEFT JOIN load_cards_with_vault c ON r.user_id = c.user_id AND r.card_index = c.card_index
