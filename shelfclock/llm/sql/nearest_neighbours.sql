WITH usable AS (
    SELECT vec_id, [coalesce(part::DOUBLE, 'nan') FOR part IN embedding] AS vector,
           sqrt(list_dot_product(vector, vector)) AS norm
    FROM embeddings WHERE isfinite(norm) AND norm > 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_dot_product(asked.vector, other.vector) / (asked.norm * other.norm) AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
