-- Compares every vector with every other, and follows the links to their end.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable AS a
    JOIN usable AS b ON len(a.v) = len(b.v)
    WHERE source != target AND list_cosine_similarity(a.v, b.v) >= 0.95
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reached JOIN links ON source = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
