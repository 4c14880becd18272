-- Ten most similar usable catalog rows per usable catalog row, by cosine.
WITH u AS MATERIALIZED (
    SELECT catalog_id, merchant_name, embedding FROM merchant_catalog
    WHERE embedding IS NOT NULL
      AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
p AS (
    SELECT q.catalog_id AS query_catalog_id, c.catalog_id AS match_catalog_id,
           q.merchant_name AS input, c.merchant_name AS match,
           list_dot_product(q.embedding, c.embedding)
             / (sqrt(list_dot_product(q.embedding, q.embedding)) * sqrt(list_dot_product(c.embedding, c.embedding)))
             AS score
    FROM u q, u c),
r AS (SELECT *, row_number() OVER (PARTITION BY query_catalog_id ORDER BY score DESC, match_catalog_id) AS rank
      FROM p)
SELECT query_catalog_id, CAST(rank AS INTEGER) AS rank, match_catalog_id, input, match, score
FROM r WHERE rank <= 10
