-- Hour, Monday-based day of week and weekend flag per transaction.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT network_transaction_id, CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
       CAST(isodow(transaction_timestamp) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(transaction_timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM transactions
