-- File-safe slug of each distinct requested name.
SELECT DISTINCT merchant_name,
       replace(replace(lower(merchant_name), ' ', '_'), '.', '') AS slug
FROM merchant_requests
