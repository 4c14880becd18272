-- Requested slugs known neither to the catalog nor to a stored answer.
WITH r AS (SELECT replace(replace(lower(merchant_name), ' ', '_'), '.', '') AS slug, requested_at
           FROM merchant_requests),
k AS (SELECT replace(replace(lower(merchant_name), ' ', '_'), '.', '') AS slug FROM merchant_catalog
      UNION SELECT replace(replace(lower(merchant_name), ' ', '_'), '.', '') FROM merchant_responses)
SELECT slug, count(*) AS requests, min(requested_at) AS first_requested_at
FROM r WHERE slug NOT IN (SELECT slug FROM k WHERE slug IS NOT NULL) GROUP BY slug
