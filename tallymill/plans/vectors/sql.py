"""Brute-force DuckDB SQL equivalents of the distance queries."""

_VALID_VECTORS = """
WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""

DISTANCES_TO_LABEL_MEANS = f"""{_VALID_VECTORS},
means AS (
    SELECT label, list(mean ORDER BY axis) AS v
    FROM (SELECT label, axis, avg(x) AS mean
          FROM (SELECT label, unnest(range(64)) AS axis, unnest(v) AS x FROM usable)
          WHERE label IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1)
SELECT x.vec_id AS x_id, y.label AS y_id, list_distance(x.v, y.v) AS distance
FROM usable x, means y"""

NEAREST_OF_OTHER_LABEL = f"""{_VALID_VECTORS}
SELECT x_id, best.y_id, best.distance
FROM (SELECT x.vec_id AS x_id,
             min(struct_pack(distance := list_distance(x.v, y.v), y_id := y.vec_id)) AS best
      FROM usable x JOIN usable y ON x.label <> y.label GROUP BY 1)"""
