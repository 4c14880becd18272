-- Category and country per transaction, with distinct merchants per category.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
c AS (SELECT t.network_transaction_id, t.merchant_id, coalesce(m.category, 'Retail') AS category,
             coalesce(t.merchant_country, 'USA') AS country
      FROM transactions t LEFT JOIN mcc_categories m ON t.merchant_category_code = m.mcc),
idx AS (SELECT category, count(DISTINCT merchant_id) AS merchants_in_category FROM c GROUP BY category)
SELECT network_transaction_id, category, country, merchants_in_category FROM c JOIN idx USING (category)
