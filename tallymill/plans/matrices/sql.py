"""DuckDB SQL equivalents of the matrix queries, using one window partition per matrix."""

_CELLS = """
    (SELECT matrix_id, row_pos, unnest(range(len(cells))) AS col, unnest(cells) AS value,
            len(cells) AS width
     FROM matrix_rows)"""

_ROW_MAJOR_WINDOW = "(PARTITION BY matrix_id ORDER BY row_pos, col)"

NEGATED_IN_RANGE = """
SELECT matrix_id, row_pos, list_transform(cells, lambda v: if(v > 3 AND v < 8, -v, v)) AS cells
FROM matrix_rows"""

MAX_REPLACED = """
SELECT matrix_id, row_pos, list_transform(cells, lambda v: if(v = highest, 0, v)) AS cells
FROM (SELECT *, max(list_max(cells)) OVER (PARTITION BY matrix_id) AS highest FROM matrix_rows)"""

FIRST_ROWS_CARTESIAN_PRODUCT = f"""
SELECT matrix_id, a.col * b.width + b.col AS pair_pos, a.value AS x, b.value AS y
FROM {_CELLS} a JOIN {_CELLS} b USING (matrix_id)
WHERE a.row_pos = 0 AND b.row_pos = 1"""

ROWS_CONTAINING_VALUES = (
    "SELECT * FROM matrix_rows WHERE list_has_all(cells, [0, 1, 3])"
)

NON_CONSTANT_ROWS = "SELECT * FROM matrix_rows WHERE list_unique(cells) > 1"

DISTINCT_ROWS = """
SELECT matrix_id,
       row_number() OVER (PARTITION BY matrix_id ORDER BY
           list_transform(cells, lambda v: [(v IS NOT NULL)::INT, coalesce(v, 0)])) - 1 AS row_pos,
       cells
FROM (SELECT DISTINCT matrix_id, cells FROM matrix_rows)"""

DIAGONAL_PRODUCT = """
SELECT matrix_id, count(factor) AS factors, coalesce(product(factor), 1) AS product
FROM (SELECT matrix_id,
             if(row_pos BETWEEN 0 AND len(cells), nullif(cells[row_pos + 1], 0), NULL) AS factor
      FROM matrix_rows)
GROUP BY 1"""

SAME_VALUES_AS_NEXT_ROW = """
SELECT matrix_id, row_pos, list_sort(cells) IS NOT DISTINCT FROM list_sort(following) AS same
FROM (SELECT *, lead(cells) OVER (PARTITION BY matrix_id ORDER BY row_pos) AS following
      FROM matrix_rows)
WHERE following IS NOT NULL"""

MAX_AFTER_ZERO = f"""
SELECT matrix_id, max(value) AS max_after_zero
FROM (SELECT DISTINCT matrix_id FROM matrix_rows)
LEFT JOIN (SELECT * FROM {_CELLS} QUALIFY lag(value) OVER {_ROW_MAJOR_WINDOW} = 0) USING (matrix_id)
GROUP BY 1"""

RUN_LENGTHS = f"""
SELECT matrix_id, run_pos, value, count(*) AS run_length
FROM (SELECT *, (sum(is_new::INT) OVER {_ROW_MAJOR_WINDOW} - 1)::BIGINT AS run_pos
      FROM (SELECT *, [value] IS DISTINCT FROM lag([value]) OVER {_ROW_MAJOR_WINDOW} AS is_new FROM {_CELLS}))
GROUP BY 1, 2, 3"""
