-- Catalog rows matching each request by exact, case-insensitive or substring match.
SELECT r.request_id, 'exact' AS mode, c.catalog_id
FROM merchant_requests r JOIN merchant_catalog c ON r.merchant_name = c.merchant_name
UNION ALL
SELECT r.request_id, 'ignore_case', c.catalog_id
FROM merchant_requests r JOIN merchant_catalog c ON lower(r.merchant_name) = lower(c.merchant_name)
UNION ALL
SELECT r.request_id, 'contains', c.catalog_id
FROM merchant_requests r JOIN merchant_catalog c ON contains(lower(c.merchant_name), lower(r.merchant_name))
