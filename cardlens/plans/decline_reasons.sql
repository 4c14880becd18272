-- Standard decline reason of each transaction's response code.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT network_transaction_id, response_code,
       CASE WHEN response_code IS NULL OR response_code = '00' THEN NULL
            WHEN response_code = '05' THEN 'Do not honor'
            WHEN response_code = '51' THEN 'Insufficient funds'
            WHEN response_code = '54' THEN 'Expired card'
            WHEN response_code = '57' THEN 'Transaction not permitted'
            WHEN response_code = '61' THEN 'Exceeds withdrawal limit'
            WHEN response_code = '62' THEN 'Restricted card'
            WHEN response_code = '63' THEN 'Security violation'
            WHEN response_code = '65' THEN 'Exceeds withdrawal frequency'
            ELSE 'Other' END AS reason
FROM transactions
