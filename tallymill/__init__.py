"""Batch and streaming PySpark jobs: log alerts, review ETL, validated loads and reports."""

__version__ = "0.1.0"
