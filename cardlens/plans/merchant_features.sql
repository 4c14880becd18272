-- Thirteen features and two descriptors per merchant over the deduplicated transactions.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
t AS (SELECT * FROM transactions WHERE merchant_id IS NOT NULL),
a AS (
    SELECT merchant_id,
           avg(transaction_amount) AS avg_ticket_size,
           sum(transaction_amount) AS total_volume,
           count(*) AS transaction_count,
           count(DISTINCT customer_id) AS unique_customers,
           avg(fraud_score) AS avg_fraud_score,
           count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS decline_rate,
           count(*) FILTER (WHERE transaction_type = 'refund') / count(*) AS refund_rate,
           avg(cross_border_indicator) AS international_customer_ratio,
           arg_min(merchant_category_code, network_transaction_id)
               FILTER (WHERE merchant_category_code IS NOT NULL) AS mcc,
           arg_min(merchant_name, network_transaction_id)
               FILTER (WHERE merchant_name IS NOT NULL) AS merchant_name,
           CAST(sum(chargeback) AS BIGINT) AS chargeback_count,
           count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS online_ratio
    FROM t GROUP BY merchant_id)
SELECT merchant_id, avg_ticket_size, total_volume, transaction_count, unique_customers, avg_fraud_score,
       decline_rate, refund_rate, international_customer_ratio, mcc, merchant_name, chargeback_count,
       online_ratio,
       transaction_count / nullif(unique_customers, 0) AS transactions_per_customer,
       nullif(unique_customers, 0) / transaction_count AS repeat_customer_score,
       chargeback_count / transaction_count AS chargeback_rate
FROM a
