-- Distinct card-export rows refused by the card load.
SELECT user_id, card_index, card_number, reason FROM card_rows WHERE reason IS NOT NULL
