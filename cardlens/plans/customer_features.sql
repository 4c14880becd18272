-- Twenty-one spending features per customer over the deduplicated transactions.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
t AS (
    SELECT *, hour(transaction_timestamp) AS hr,
           CASE WHEN isodow(transaction_timestamp) IN (6, 7) THEN 1 ELSE 0 END AS wknd
    FROM transactions WHERE customer_id IS NOT NULL),
peak AS (
    SELECT customer_id, hr AS peak_hour FROM (
        SELECT customer_id, hr, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, hr) AS rn
        FROM t GROUP BY customer_id, hr) WHERE rn = 1),
a AS (
    SELECT customer_id,
           avg(transaction_amount) AS avg_transaction_amount,
           stddev_samp(transaction_amount) AS transaction_amount_std,
           sum(transaction_amount) AS total_spend,
           count(*) AS transaction_count,
           count(DISTINCT merchant_id) AS unique_merchants,
           count(DISTINCT merchant_category_code) AS unique_mcc_count,
           count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS online_transaction_ratio,
           avg(cross_border_indicator) AS international_ratio,
           avg(wknd) AS weekend_ratio,
           avg(fraud_score) AS avg_fraud_score,
           avg(velocity_24h) AS avg_velocity_24h,
           count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS decline_rate,
           avg(available_credit) AS avg_available_credit,
           avg(spending_limit_daily) AS avg_spending_limit,
           CAST(sum(chargeback) AS BIGINT) AS chargeback_count
    FROM t GROUP BY customer_id)
SELECT a.customer_id, avg_transaction_amount, transaction_amount_std, total_spend, transaction_count,
       unique_merchants, unique_mcc_count, online_transaction_ratio, international_ratio,
       CAST(peak_hour AS INTEGER) AS peak_hour, weekend_ratio, avg_fraud_score, avg_velocity_24h,
       decline_rate, avg_available_credit, avg_spending_limit, chargeback_count,
       transaction_count / 90.0 AS transaction_frequency,
       unique_merchants / transaction_count AS merchant_diversity,
       total_spend / nullif(unique_merchants, 0) AS spend_per_merchant,
       transaction_amount_std / nullif(avg_transaction_amount, 0) AS amount_variance_coef,
       chargeback_count / transaction_count AS chargeback_rate
FROM a JOIN peak USING (customer_id)
