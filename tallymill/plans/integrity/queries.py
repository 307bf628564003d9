"""Primary key, column, row and foreign key checks on a directory of Parquet tables."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.constraints import (
    count_violations,
    find_key_violations,
    find_missing_parent_keys,
)
from tallymill.operators.joins import union_all
from tallymill.plans.dormitory.rules import (
    room_column_rules,
    sex_rule,
    student_column_rules,
)
from tallymill.sources.tables import read_table

PRIMARY_KEYS = {"dorm_rooms": "id", "dorm_students": "id", "app_reviews": "review_id"}

# Each entry is (child table, foreign key column, parent table, parent key).
FOREIGN_KEYS = (
    ("dorm_students", "room", "dorm_rooms", "id"),
    ("film_cast", "film_id", "films", "film_id"),
    ("film_inventory", "film_id", "films", "film_id"),
    ("film_rentals", "inventory_id", "film_inventory", "inventory_id"),
    ("film_rentals", "customer_id", "film_customers", "customer_id"),
    ("film_payments", "rental_id", "film_rentals", "rental_id"),
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and duplicate primary keys in tables whose keys are not enforced upstream."""
    return union_all(
        find_key_violations(read_table(spark, data_dir, table), key).select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.when(F.col(key).isNull(), "null").otherwise("repeated").alias("problem"),
            "row_count",
        )
        for table, key in PRIMARY_KEYS.items()
    )


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dormitory values are missing, too long or of the wrong type, per column and rule."""
    rules_by_table = {
        "dorm_rooms": room_column_rules(),
        "dorm_students": student_column_rules(),
    }
    return union_all(
        count_violations(
            read_table(spark, data_dir, table), rules_by_table[table]
        ).select(F.lit(table).alias("table_name"), "*")
        for table in rules_by_table
    )


def students_with_invalid_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students whose ``sex`` is neither null nor an allowed value."""
    return read_table(spark, data_dir, "dorm_students").where(sex_rule().broken)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values missing from their parent table, with orphaned row counts."""
    get_table = cache(partial(read_table, spark, data_dir))
    return union_all(
        find_missing_parent_keys(
            get_table(child), foreign_key, get_table(parent), parent_key
        ).select(F.lit(f"{child}.{foreign_key}").alias("reference"), "*")
        for child, foreign_key, parent, parent_key in FOREIGN_KEYS
    )
