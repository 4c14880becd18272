-- Ten most similar rows within the persona of each query's best-scoring match.
WITH u AS MATERIALIZED (
    SELECT catalog_id, merchant_name, persona, embedding FROM merchant_catalog
    WHERE embedding IS NOT NULL
      AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
p AS (
    SELECT q.catalog_id AS qid, q.merchant_name AS query, c.catalog_id AS cid, c.merchant_name AS matched,
           c.persona,
           list_dot_product(q.embedding, c.embedding)
             / (sqrt(list_dot_product(q.embedding, q.embedding)) * sqrt(list_dot_product(c.embedding, c.embedding)))
             AS score
    FROM u q, u c),
anchor AS (
    SELECT qid, persona AS anchor_persona FROM (
        SELECT qid, persona, row_number() OVER (PARTITION BY qid ORDER BY score DESC, cid) AS rn
        FROM p WHERE persona IS NOT NULL) WHERE rn = 1),
r AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.qid ORDER BY score DESC, cid) AS rank
    FROM p JOIN anchor a ON p.qid = a.qid AND p.persona = a.anchor_persona)
SELECT qid AS query_catalog_id, CAST(rank AS INTEGER) AS rank, query, matched AS merchant_matched,
       cid AS match_catalog_id, persona, score AS match_score
FROM r WHERE rank <= 10
