"""Individual checks that return the offending rows or values, for investigating audit findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.constraints import check, find_key_violations, find_orphans
from tallymill.plans.rentals.tables import EXTRACT_TABLES
from tallymill.sources.gate import check_sources
from tallymill.sources.tables import read_table, table_path


def extract_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rental extract exists and is non-empty and, if so, its row count."""
    paths = {name: table_path(data_dir, name) for name in EXTRACT_TABLES}
    return check_sources(spark, paths, spark.read.parquet)


def null_or_duplicate_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate student ids."""
    return find_key_violations(read_table(spark, data_dir, "dorm_students"), "id")


def students_in_unknown_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students whose room is given but does not exist."""
    students = read_table(spark, data_dir, "dorm_students")
    rooms = read_table(spark, data_dir, "dorm_rooms")
    return find_orphans(students, "room", rooms, "id")


def rentals_with_negative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals whose ``return_date`` precedes ``rental_date``. Open rentals are valid."""
    rule = check("return_date", F.col("return_date") >= F.col("rental_date"))
    return read_table(spark, data_dir, "film_rentals").where(rule.broken)
