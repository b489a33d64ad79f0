-- Real numbers of the loaded cards of every client in the yearly fraud report.
SELECT c.user_id, c.card_index, c.card_number AS card_number_dpan, v.card_number_pan
FROM load_cards_with_vault c JOIN card_vault v ON c.card_number = v.card_number_dpan
WHERE c.user_id IN (SELECT client_id FROM fraud_report)
