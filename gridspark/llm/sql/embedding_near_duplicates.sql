WITH RECURSIVE vectors AS MATERIALIZED (${usable_vectors}),
links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
