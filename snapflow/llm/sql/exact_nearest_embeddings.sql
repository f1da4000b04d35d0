WITH
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.v, other.v) AS score
    FROM usable asking JOIN usable other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
