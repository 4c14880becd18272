-- Recomputed network fee and cross-border flag per transaction.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT network_transaction_id,
       round(CAST(transaction_amount * interchange_rate / 100 AS DECIMAL(38, 10)), 2)::DOUBLE AS fee,
       CASE WHEN coalesce(merchant_country, 'US') <> 'US' THEN 1 ELSE 0 END AS cross_border
FROM transactions
