WITH vectors AS MATERIALIZED (${usable_vectors}),
distances AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
    vec_id, score
FROM distances
QUALIFY rank <= 10
