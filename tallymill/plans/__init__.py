"""Jobs and reports, organised into one package per domain.

In each package, ``queries`` runs them against a directory of Parquet tables, and ``sql`` provides
independent DuckDB reference queries for the tests. The other modules take DataFrames or paths.
"""
