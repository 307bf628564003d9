"""Census batch job: parse the CSV once, then write the results of all standard queries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallymill.plans.census.answers import STANDARD_QUERIES, run_queries, headline
from tallymill.sources.csv_files import read_csv, read_header
from tallymill.sources.gate import reporting_unreadable, require_source
from tallymill.sources.tables import write_results
from tallymill.workspace import materialize

logger = logging.getLogger(__name__)

# Data types of the numeric columns. All other columns are read as strings.
NUMERIC_TYPES = {
    "row_no": LongType(),
    "age": IntegerType(),
    "fnlwgt": IntegerType(),
    "education_num": IntegerType(),
    "capital_gain": IntegerType(),
    "capital_loss": IntegerType(),
    "hours_per_week": IntegerType(),
}


def read_census(spark: SparkSession, path: str) -> DataFrame:
    """Read census CSV files, replacing hyphens in column names with underscores.

    Empty fields are read as null. Non-numeric text in a numeric column fails the read instead of
    being coerced to null.
    """
    require_source(spark, path)
    column_mapping = {
        raw_name: raw_name.replace("-", "_") for raw_name in read_header(spark, path)
    }
    schema = StructType(
        [
            StructField(
                raw_name, NUMERIC_TYPES.get(column_mapping[raw_name], StringType())
            )
            for raw_name in column_mapping
        ]
    )
    return read_csv(spark, path, schema).toDF(*column_mapping.values())


def run_census_report(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Overwrite each query's subdirectory in ``output_dir`` and return the headline metrics."""
    with reporting_unreadable(path):
        people = materialize(read_census(spark, path), "census")
    results = run_queries(people, {**STANDARD_QUERIES, "headline": headline})
    headline_df = results.pop("headline")
    write_results(spark, results, output_dir)
    logger.info("Wrote %d answers to %s.", len(results), output_dir)
    return headline_df
