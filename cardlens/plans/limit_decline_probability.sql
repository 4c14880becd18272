-- Row-only decline probability presets.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT network_transaction_id,
       0.01 + CASE WHEN fraud_score > 70 THEN 0.15 ELSE 0 END
            + CASE WHEN transaction_amount > spending_limit_daily THEN 0.05 ELSE 0 END AS p_default,
       0.02 + CASE WHEN fraud_score > 80 THEN 0.10 ELSE 0 END
            + CASE WHEN transaction_amount > spending_limit_daily THEN 0.05 ELSE 0 END AS p_legacy
FROM transactions
