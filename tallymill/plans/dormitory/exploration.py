"""Individual steps of the dormitory job, each run against the Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.times import age_years
from tallymill.plans.dormitory import reports, rules
from tallymill.plans.dormitory.job import export_report, read_report_items
from tallymill.plans.dormitory.load import STUDENT_ORDER
from tallymill.plans.dormitory.queries import (
    AS_OF,
    read_for_reports,
    read_raw,
    room_statistics,
)
from tallymill.sources.tables import (
    ensure_namespace,
    replace_sorted_table,
    replace_table,
)
from tallymill.workspace import new_scratch_path, unique_name


def _valid_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.filter_valid_rows(
        rules.flag_invalid_rows(read_raw(spark, data_dir))
    ).students


def _new_table_name(spark: SparkSession, name: str) -> str:
    namespace = unique_name("dormitory")
    ensure_namespace(spark, namespace, new_scratch_path(spark, "dormitory"))
    return f"{namespace}.{name}"


def _export_and_read_report(
    spark: SparkSession, data_dir: str, report_format: str
) -> DataFrame:
    report_dir = new_scratch_path(spark, "report")
    export_report(read_for_reports(spark, data_dir), report_dir, report_format, AS_OF)
    return read_report_items(spark, report_dir, report_format)


def student_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid student's age in completed years."""
    age = age_years("birthday", AS_OF).alias("age")
    return _valid_students(spark, data_dir).select("id", "birthday", age)


def age_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age range of each occupied room."""
    return reports.age_gaps(room_statistics(spark, data_dir))


def stored_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rooms to a table in a new namespace and return the table."""
    table_name = _new_table_name(spark, "rooms")
    replace_table(rules.filter_valid_rooms(read_raw(spark, data_dir).rooms), table_name)
    return spark.table(table_name)


def stored_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid students to a table sorted by room and sex and return the table."""
    table_name = _new_table_name(spark, "students")
    replace_sorted_table(_valid_students(spark, data_dir), table_name, STUDENT_ORDER)
    return spark.table(table_name)


def exported_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as JSON to a new directory and return its items."""
    return _export_and_read_report(spark, data_dir, "json")


def exported_as_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as XML to a new directory and return its items."""
    return _export_and_read_report(spark, data_dir, "xml")
