-- Ten best matches within the anchor persona for every resolvable request name.
WITH u AS MATERIALIZED (
    SELECT catalog_id, merchant_name, persona, embedding,
           lower(regexp_replace(merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS key
    FROM merchant_catalog
    WHERE embedding IS NOT NULL
      AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
q AS (
    SELECT DISTINCT lower(regexp_replace(merchant_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS query_name
    FROM merchant_requests),
res AS (SELECT q.query_name, min(u.catalog_id) AS qid FROM q JOIN u ON q.query_name = u.key GROUP BY q.query_name),
p AS (
    SELECT res.query_name, c.catalog_id AS cid, c.merchant_name AS matched_name, c.persona,
           list_dot_product(qe.embedding, c.embedding)
             / (sqrt(list_dot_product(qe.embedding, qe.embedding)) * sqrt(list_dot_product(c.embedding, c.embedding)))
             AS score
    FROM res JOIN u qe ON qe.catalog_id = res.qid, u c),
anchor AS (
    SELECT query_name, persona AS ap FROM (
        SELECT query_name, persona, row_number() OVER (PARTITION BY query_name ORDER BY score DESC, cid) AS rn
        FROM p WHERE persona IS NOT NULL) WHERE rn = 1),
r AS (SELECT p.*, row_number() OVER (PARTITION BY p.query_name ORDER BY score DESC, cid) AS rank
      FROM p JOIN anchor a ON p.query_name = a.query_name AND p.persona = a.ap)
SELECT query_name, CAST(rank AS INTEGER) AS rank, cid AS matched_catalog_id, matched_name, persona, score
FROM r WHERE rank <= 10
