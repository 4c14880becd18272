-- One English sentence per transaction.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT t.network_transaction_id,
       'Transaction of $' || coalesce(CAST(t.transaction_amount AS VARCHAR), '') || ' at '
       || coalesce(t.merchant_name, '') || ' in ' || coalesce(t.merchant_country, '') || ' for '
       || coalesce(m.category, '') AS text
FROM transactions t LEFT JOIN mcc_categories m ON t.merchant_category_code = m.mcc
