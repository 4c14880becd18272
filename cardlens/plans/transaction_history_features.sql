-- What was known of its customer and merchant when each transaction happened, from all pairs within a key.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
customer AS (
    SELECT t.network_transaction_id, count(h.network_transaction_id) AS n,
           count(*) FILTER (WHERE h.transaction_timestamp >= t.transaction_timestamp - INTERVAL 1 HOUR) AS v1,
           count(*) FILTER (WHERE h.transaction_timestamp >= t.transaction_timestamp - INTERVAL 24 HOUR) AS v24,
           avg(h.transaction_amount) AS mean,
           count(*) FILTER (WHERE h.merchant_id = t.merchant_id) AS visits
    FROM transactions t LEFT JOIN transactions h
      ON h.customer_id = t.customer_id AND h.received_at < t.transaction_timestamp
         AND h.network_transaction_id <> t.network_transaction_id
    WHERE t.customer_id IS NOT NULL GROUP BY t.network_transaction_id),
merchant AS (
    SELECT t.network_transaction_id, count(h.network_transaction_id) AS n,
           count(*) FILTER (WHERE h.authorization_decision = 'declined') AS declines
    FROM transactions t LEFT JOIN transactions h
      ON h.merchant_id = t.merchant_id AND h.received_at < t.transaction_timestamp
         AND h.network_transaction_id <> t.network_transaction_id
    WHERE t.merchant_id IS NOT NULL GROUP BY t.network_transaction_id)
SELECT network_transaction_id, c.n AS customer_transactions, c.v1 AS velocity_1h, c.v24 AS velocity_24h,
       c.mean AS customer_avg_amount, t.transaction_amount / nullif(c.mean, 0) AS amount_ratio,
       CASE WHEN t.merchant_id IS NOT NULL THEN c.visits = 0 END AS new_merchant,
       m.n AS merchant_transactions, m.declines / nullif(m.n, 0) AS merchant_decline_rate
FROM transactions t LEFT JOIN customer c USING (network_transaction_id) LEFT JOIN merchant m USING (network_transaction_id)
