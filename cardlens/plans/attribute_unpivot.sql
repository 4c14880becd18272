-- Six display attributes per catalog row, with the count of filled ones.
WITH c AS (
    SELECT *, CAST((merchant_name IS NOT NULL)::INT + (persona IS NOT NULL)::INT + (country IS NOT NULL)::INT
                   + (city IS NOT NULL)::INT + (sector IS NOT NULL)::INT + (founded_year IS NOT NULL)::INT
                   AS INTEGER) AS filled
    FROM merchant_catalog)
SELECT catalog_id, 'merchant_name' AS attribute, merchant_name AS value, filled FROM c
UNION ALL SELECT catalog_id, 'persona', persona, filled FROM c
UNION ALL SELECT catalog_id, 'country', country, filled FROM c
UNION ALL SELECT catalog_id, 'city', city, filled FROM c
UNION ALL SELECT catalog_id, 'sector', sector, filled FROM c
UNION ALL SELECT catalog_id, 'founded_year', founded_year, filled FROM c
