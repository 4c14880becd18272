-- The catalog merchant of every spelling of a name, by edit distance between all pairs of clean forms.
WITH transactions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY network_transaction_id ORDER BY received_at) AS rn
        FROM card_txns) WHERE rn = 1),
names AS (SELECT merchant_name, sum(t)::BIGINT AS transactions, sum(r)::BIGINT AS requests
          FROM (SELECT merchant_name, 1 AS t, 0 AS r FROM transactions
                UNION ALL SELECT merchant_name, 0, 1 FROM merchant_requests)
          WHERE merchant_name IS NOT NULL GROUP BY merchant_name),
all_names AS (SELECT merchant_name FROM names UNION SELECT merchant_name FROM merchant_catalog),
clean AS (SELECT merchant_name, regexp_replace(strip_accents(regexp_replace(
              lower(merchant_name), '#[0-9]+[\s\x{00A0}]*$', '')), '[^\p{L}\p{Nd}]', '', 'g') AS form
          FROM all_names),
forms AS (SELECT DISTINCT form FROM clean JOIN names USING (merchant_name) WHERE form <> ''),
known AS (SELECT form, min(catalog_id) AS catalog_id, arg_min(merchant_name, catalog_id) AS catalog_name
          FROM merchant_catalog JOIN clean USING (merchant_name) WHERE form <> '' GROUP BY form),
pairs AS (SELECT f.form, k.catalog_id, k.catalog_name,
                 1 - levenshtein(f.form, k.form) / greatest(length(f.form), length(k.form)) AS similarity
          FROM forms f JOIN known k
            ON least(length(f.form), length(k.form)) >= 0.9 * greatest(length(f.form), length(k.form))),
best AS (SELECT * FROM pairs WHERE similarity >= 0.9
         QUALIFY row_number() OVER (PARTITION BY form ORDER BY similarity DESC, catalog_id) = 1)
SELECT merchant_name, catalog_id, catalog_name, similarity, transactions, requests
FROM names JOIN clean USING (merchant_name) LEFT JOIN best USING (form)
