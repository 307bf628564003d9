"""DuckDB reference SQL for the distribution queries."""

_GRID = f"quantile_cont(value, {[percent / 100 for percent in range(101)]})"

SAMPLE = "SELECT value FROM events WHERE isfinite(value)"

SORTED_VALUES = (
    f"SELECT row_number() OVER (ORDER BY value) - 1 AS position, value FROM ({SAMPLE})"
)

PERCENTILE_GRID = f"""
SELECT unnest(range(101))::INT AS percentile, unnest(grid) AS value
FROM (SELECT {_GRID} AS grid FROM ({SAMPLE}))
WHERE grid IS NOT NULL"""

BENCHMARK_COMPARISON = f"""
SELECT avg(value) - 60 AS mean_excess, quantile_cont(value, 0.5) AS median,
       (SELECT min(percentile) FROM ({PERCENTILE_GRID}) WHERE value > 60) AS first_percentile,
       avg((value > 60)::INT) AS share_above, stddev_pop(value) AS std
FROM ({SAMPLE})"""

MEAN_EXCESS = f"SELECT avg(value) - 60 AS mean_excess FROM ({SAMPLE})"

SHARE_ABOVE = f"SELECT avg((value > 60)::INT) AS share_above FROM ({SAMPLE})"

STDDEV = f"SELECT stddev_pop(value) AS std FROM ({SAMPLE})"

MEDIAN = f"SELECT median(value) AS median FROM ({SAMPLE})"

SUMMARY_BY_TYPE = """
SELECT event_type, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM events WHERE isfinite(value) GROUP BY 1"""

PERCENTILES_BY_TYPE = f"""
SELECT event_type, unnest(range(101))::INT AS percentile, unnest(grid) AS value
FROM (SELECT event_type, {_GRID} AS grid FROM events WHERE isfinite(value) GROUP BY 1)"""

FIRST_PERCENTILE_BY_TYPE = f"""
SELECT event_type, min(percentile) FILTER (value > 60) AS first_percentile
FROM ({PERCENTILES_BY_TYPE}) GROUP BY 1"""

NEGATED_IN_RANGE = """
SELECT event_id, if(value > 3 AND value < 8, -value, value) AS value
FROM events WHERE isfinite(value)"""

MAX_REPLACED = """
SELECT event_id, if(value = max(value) OVER (), 0, value) AS value
FROM events WHERE isfinite(value)"""
