WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS parts
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), queries AS (
    SELECT vec_id, max(parts) AS parts FROM whole WHERE vec_id % 50 = 0 GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           CAST(list_inner_product(CAST(q.parts AS DOUBLE[]), CAST(v.parts AS DOUBLE[])) AS BIGINT) AS score
    FROM queries q JOIN whole v ON q.vec_id <> v.vec_id AND len(q.parts) = len(v.parts)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
