-- Fraud score blended from customer, merchant and issuer mean scores.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
cust AS (SELECT customer_id, avg(fraud_score) AS c_fraud, avg(transaction_amount) AS c_amt,
                count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS c_online
         FROM transactions WHERE customer_id IS NOT NULL GROUP BY customer_id),
merch AS (SELECT merchant_id, avg(fraud_score) AS m_fraud, avg(transaction_amount) AS m_ticket,
                 count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS m_decline,
                 count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS m_online
          FROM transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id),
iss AS (SELECT issuer_id, avg(fraud_score) AS i_fraud,
               1 - count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS i_approval
        FROM transactions WHERE issuer_id IS NOT NULL GROUP BY issuer_id),
e AS (SELECT t.*, c.*, m.*, i.*, c.customer_id IS NULL AS c_missing, m.merchant_id IS NULL AS m_missing,
             i.issuer_id IS NULL AS i_missing
      FROM transactions t
      LEFT JOIN cust c ON t.customer_id = c.customer_id
      LEFT JOIN merch m ON t.merchant_id = m.merchant_id
      LEFT JOIN iss i ON t.issuer_id = i.issuer_id),
s AS (SELECT *,
             greatest(coalesce(transaction_amount, m_ticket, c_amt, 50.0), 5.0) AS amount,
             least(greatest(round(CAST(0.4 * coalesce(c_fraud, 20) + 0.3 * coalesce(m_fraud, 20)
                                       + 0.3 * coalesce(i_fraud, 20) AS DECIMAL(38, 10)), 2)::DOUBLE, 0.0), 100.0)
                 AS blend
      FROM e)
SELECT network_transaction_id, blend AS score FROM s
