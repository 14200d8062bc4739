"""Reference SQL (DuckDB dialect) for the text jobs that SQL can state."""

VECTOR_SEARCH = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_count(embedding) = len(embedding)),
  g AS (SELECT * FROM v WHERE list_sum(list_transform(e, lambda x: x * x)) > 0),
  p AS (SELECT a.vec_id AS query_id, b.vec_id, list_cosine_similarity(a.e, b.e) AS score
        FROM g a JOIN g b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)),
  r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id ASC) AS rk FROM p)
SELECT query_id, CAST(rk AS INTEGER) AS rank, vec_id, score FROM r WHERE rk <= 5
"""
