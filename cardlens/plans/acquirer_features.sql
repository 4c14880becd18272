-- Twenty-one portfolio features and the primary network per acquirer.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
t AS (SELECT * FROM transactions WHERE acquirer_id IS NOT NULL),
nets AS (
    SELECT acquirer_id, network AS primary_network, n AS primary_network_count FROM (
        SELECT acquirer_id, network, count(*) AS n,
               row_number() OVER (PARTITION BY acquirer_id ORDER BY count(*) DESC, network) AS rn
        FROM t WHERE network IS NOT NULL GROUP BY acquirer_id, network) WHERE rn = 1),
a AS (
    SELECT acquirer_id,
           count(DISTINCT merchant_id) AS merchant_portfolio_size,
           count(DISTINCT merchant_category_code) AS mcc_diversity,
           sum(transaction_amount) AS total_processing_volume,
           avg(transaction_amount) AS avg_transaction_amount,
           count(*) AS transaction_count,
           sum(network_fee) AS total_network_fees,
           count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT merchant_country) AS country_diversity,
           avg(fraud_score) AS avg_fraud_score,
           count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS decline_rate,
           CAST(sum(chargeback) AS BIGINT) AS chargeback_count,
           avg(cross_border_indicator) AS cross_border_ratio,
           count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS ecommerce_ratio,
           count(*) FILTER (WHERE transaction_type = 'refund') / count(*) AS refund_rate,
           avg(interchange_rate) AS avg_interchange_rate
    FROM t GROUP BY acquirer_id)
SELECT a.acquirer_id, merchant_portfolio_size, mcc_diversity, total_processing_volume, avg_transaction_amount,
       transaction_count, total_network_fees, unique_customers, country_diversity, avg_fraud_score,
       decline_rate, chargeback_count, cross_border_ratio, ecommerce_ratio, refund_rate,
       primary_network, primary_network_count, avg_interchange_rate,
       transaction_count / nullif(merchant_portfolio_size, 0) AS transactions_per_merchant,
       total_processing_volume / nullif(merchant_portfolio_size, 0) AS volume_per_merchant,
       chargeback_count / transaction_count AS chargeback_rate,
       1 - decline_rate AS approval_rate,
       total_network_fees / transaction_count AS avg_fee_per_transaction,
       unique_customers / nullif(merchant_portfolio_size, 0) AS customers_per_merchant
FROM a LEFT JOIN nets USING (acquirer_id)
