-- One-row overview of the deduplicated transactions.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1)
SELECT count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customers, count(DISTINCT merchant_id) AS merchants,
       count(DISTINCT issuer_id) AS issuers, count(DISTINCT acquirer_id) AS acquirers,
       min(transaction_timestamp) AS first_at, max(transaction_timestamp) AS last_at,
       sum(transaction_amount) AS total_volume,
       100.0 * count(*) FILTER (WHERE authorization_decision = 'approved') / count(*) AS approval_rate_pct
FROM transactions
