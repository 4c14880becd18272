-- Twenty-three portfolio features per card issuer over the deduplicated transactions.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
a AS (
    SELECT issuer_id,
           count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT card_number) AS active_cards,
           sum(transaction_amount) AS total_transaction_volume,
           avg(transaction_amount) AS avg_transaction_amount,
           count(*) AS transaction_count,
           avg(available_credit) AS avg_available_credit,
           avg(spending_limit_daily) AS avg_spending_limit,
           avg(account_age_days) AS avg_account_age_days,
           avg(fraud_score) AS avg_fraud_score,
           avg(cardholder_risk_score) AS avg_cardholder_risk_score,
           count(*) FILTER (WHERE authorization_decision = 'declined') / count(*) AS decline_rate,
           count(*) FILTER (WHERE response_code = '51') / count(*) AS insufficient_funds_rate,
           CAST(sum(chargeback) AS BIGINT) AS chargeback_count,
           avg(cross_border_indicator) AS cross_border_ratio,
           count(*) FILTER (WHERE entry_mode = 'e-commerce') / count(*) AS ecommerce_ratio,
           count(*) FILTER (WHERE transaction_type = 'cash_advance') / count(*) AS cash_advance_ratio,
           coalesce(count(*) FILTER (WHERE auth_3ds_result = 'success') / nullif(count(auth_3ds_result), 0), 0.0)
               AS "3ds_success_rate",
           avg(velocity_24h) AS avg_velocity_24h
    FROM transactions WHERE issuer_id IS NOT NULL GROUP BY issuer_id)
SELECT issuer_id, active_customers, active_cards, total_transaction_volume, avg_transaction_amount,
       transaction_count, avg_available_credit, avg_spending_limit, avg_account_age_days, avg_fraud_score,
       avg_cardholder_risk_score, decline_rate, insufficient_funds_rate, chargeback_count, cross_border_ratio,
       ecommerce_ratio, cash_advance_ratio, "3ds_success_rate", avg_velocity_24h,
       transaction_count / nullif(active_customers, 0) AS transactions_per_customer,
       total_transaction_volume / nullif(active_customers, 0) AS volume_per_customer,
       chargeback_count / transaction_count AS chargeback_rate,
       1 - decline_rate AS approval_rate,
       active_cards / nullif(active_customers, 0) AS cards_per_customer
FROM a
