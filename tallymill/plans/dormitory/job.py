"""End-to-end dormitory job: read the JSON files, store the valid rows and export the report."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.series import Series, slice_by_range, with_row_number
from tallymill.plans.dormitory import reports
from tallymill.plans.dormitory.database import load_database, read_database
from tallymill.plans.dormitory.load import NAMESPACE, load_tables, read_files
from tallymill.plans.dormitory.rules import Dormitory
from tallymill.sources.jdbc import Database
from tallymill.sources.reports import (
    POSITION,
    read_report,
    require_format,
    write_report,
)

logger = logging.getLogger(__name__)

# Record schema for each report section.
SECTIONS = {
    "rooms_with_counts": "name string, student_count long",
    "smallest_avg_age": "name string, avg_age double",
    "largest_age_diff": "name string, age_diff long",
    "mixed_sex_rooms": "name string",
}


def _number_by_room_id(rooms: Series, condition: Column, *columns: str) -> DataFrame:
    """Number the rooms matching ``condition`` in id order. Scales to any number of rooms."""
    numbered_df = with_row_number(rooms.where(condition), POSITION, start=1)
    return numbered_df.select(POSITION, *columns)


def _number_by_rank(top_rooms: DataFrame, order_by: Column) -> DataFrame:
    """Number the rows of a top-five result by ``order_by``, breaking ties by id."""
    position = F.row_number().over(Window.orderBy(order_by, "id")).cast("long")
    return top_rooms.withColumn(POSITION, position).drop("id")


def export_report(
    dormitory: Dormitory, report_dir: str, report_format: str, as_of: datetime
) -> None:
    """Write the four report sections to ``report_dir``, overwriting any existing report."""
    rooms = slice_by_range(reports.room_statistics(dormitory, as_of), [], ["id"])
    section_dfs = [
        _number_by_room_id(rooms, F.lit(True), "name", "student_count"),
        _number_by_rank(reports.youngest_rooms(rooms.rows), F.asc("avg_age")),
        _number_by_rank(reports.widest_age_gaps(rooms.rows), F.desc("age_diff")),
        _number_by_room_id(rooms, F.col("mixed"), "name"),
    ]
    write_report(dict(zip(SECTIONS, section_dfs)), report_dir, report_format)
    logger.info("Wrote the %s report to %s.", report_format, report_dir)


def read_report_items(
    spark: SparkSession, report_dir: str, report_format: str
) -> DataFrame:
    """Read a report as rows of ``section``, ``position``, ``name`` and a nullable ``value``."""
    report_df = read_report(spark, report_dir, report_format, SECTIONS)
    value = F.coalesce("avg_age", "student_count", "age_diff").alias("value")
    return report_df.select("section", POSITION, "name", value)


def run_dormitory_job(
    spark: SparkSession,
    students_path: str,
    rooms_path: str,
    report_format: str,
    report_dir: str,
    namespace: str = NAMESPACE,
    location: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the files into tables, export the report as 'json' or 'xml', and return its items.

    Ages are computed at ``as_of``, which defaults to the current time.
    """
    require_format(report_format)
    tables = load_tables(
        read_files(spark, students_path, rooms_path), namespace, location
    )
    export_report(tables, report_dir, report_format, as_of or datetime.now())
    return read_report_items(spark, report_dir, report_format)


def run_dormitory_database_job(
    spark: SparkSession,
    students_path: str,
    rooms_path: str,
    report_format: str,
    report_dir: str,
    database: Database,
    namespace: str = NAMESPACE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the dormitory job against a database. Any invalid row raises ``ConstraintError``."""
    require_format(report_format)
    load_database(read_files(spark, students_path, rooms_path), database, namespace)
    tables = read_database(spark, database, namespace)
    export_report(tables, report_dir, report_format, as_of or datetime.now())
    return read_report_items(spark, report_dir, report_format)
