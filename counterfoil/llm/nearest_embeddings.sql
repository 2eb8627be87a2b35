WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query.vec_id AS query_id,
       row_number() OVER (PARTITION BY query.vec_id ORDER BY product DESC, other.vec_id)::INTEGER AS rank,
       other.vec_id,
       product::BIGINT AS score
FROM vectors AS query, vectors AS other, (SELECT list_inner_product(query.vector, other.vector) AS product)
WHERE query.vec_id % 20 = 0 AND other.vec_id <> query.vec_id
QUALIFY rank <= 20
