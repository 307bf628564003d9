"""Synthetic log lines for the alert tests."""

from datetime import datetime, timedelta

from pyspark.sql.types import LongType, StructField, StructType

from tallymill.plans.logs.records import LOG_SCHEMA

START = datetime(2024, 3, 1)
START_EPOCH = 1709251200

NUMBERED_LOG_SCHEMA = StructType([StructField("line_no", LongType()), *LOG_SCHEMA])


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def errors(
    count: int, seconds: float, bundle: str | None = "app", **fields
) -> list[dict]:
    """Return ``count`` identical error lines timestamped ``seconds`` after ``START``."""
    line = {
        "severity": "Error",
        "date": f"{START_EPOCH + seconds:.6f}",
        "bundle_id": bundle,
    }
    return [line | fields for _ in range(count)]


def add_line_numbers(lines: list[dict], first: int = 0) -> list[dict]:
    """Return the lines with a sequential ``line_no`` starting at ``first``."""
    return [
        line | {"line_no": line_no} for line_no, line in enumerate(lines, start=first)
    ]
