"""Report queries on the valid rows of the Parquet tables ``dorm_rooms`` and ``dorm_students``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.dormitory import reports
from tallymill.plans.dormitory.rules import (
    Dormitory,
    prevalidate_students,
    filter_valid_rooms,
)
from tallymill.sources.tables import read_table

# Fixed reference time for age calculations, so results are reproducible.
AS_OF = datetime(2026, 2, 28, 12)


def read_raw(spark: SparkSession, data_dir: str) -> Dormitory:
    """Read the room and student tables without validation."""
    return Dormitory(
        *(read_table(spark, data_dir, f"dorm_{name}") for name in Dormitory._fields)
    )


def read_for_reports(spark: SparkSession, data_dir: str) -> Dormitory:
    """Read and validate rooms and students, skipping the room foreign key check."""
    raw = read_raw(spark, data_dir)
    return Dormitory(filter_valid_rooms(raw.rooms), prevalidate_students(raw.students))


def room_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all statistics for each room."""
    return reports.room_statistics(read_for_reports(spark, data_dir), AS_OF)


def room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of students in each room."""
    return reports.room_counts(room_statistics(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rooms with the lowest average age."""
    return reports.youngest_rooms(room_statistics(spark, data_dir))


def widest_age_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rooms with the widest age range."""
    return reports.widest_age_gaps(room_statistics(spark, data_dir))


def mixed_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rooms with students of both sexes."""
    return reports.mixed_rooms(room_statistics(spark, data_dir))
