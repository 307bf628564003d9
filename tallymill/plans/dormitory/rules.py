"""Validation rules for rooms and students.

Raw rooms have ``id`` and ``name``; raw students add ``birthday`` (string), ``room`` and ``sex``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import parse_iso_wall_clock
from tallymill.operators import constraints
from tallymill.operators.constraints import (
    RowRule,
    check,
    max_length,
    not_null,
    parseable_rule,
)
from tallymill.workspace import materialize

NAME_LENGTH = 100
SEXES = ("M", "F")


class Dormitory(NamedTuple):
    """Room and student DataFrames at the same validation stage: raw, flagged or valid."""

    rooms: DataFrame
    students: DataFrame


def room_column_rules() -> list[RowRule]:
    """Return the not-null and length constraints for rooms."""
    return [not_null("id"), not_null("name"), max_length("name", NAME_LENGTH)]


def student_column_rules() -> list[RowRule]:
    """Return the not-null, length and type constraints for students. ``room`` is nullable."""
    return [
        *map(not_null, ("id", "name", "birthday", "sex")),
        max_length("name", NAME_LENGTH),
        max_length("sex", 1),
        parseable_rule("birthday", parse_iso_wall_clock),
    ]


def sex_rule() -> RowRule:
    """Return the check constraint that restricts ``sex`` to the allowed values."""
    return check("sex", F.col("sex").isin(*SEXES))


def flag_invalid_rows(raw: Dormitory) -> Dormitory:
    """Add rejection reasons to each row and materialize the results for downstream steps.

    Students that reference a rejected room are also rejected.
    """
    rooms = constraints.flag_key_violations(
        constraints.flag_rule_violations(raw.rooms, room_column_rules()), "id"
    )
    rooms = materialize(rooms, "rooms")
    students = constraints.flag_key_violations(
        constraints.flag_rule_violations(
            raw.students, [*student_column_rules(), sex_rule()]
        ),
        "id",
        references={"room": constraints.accepted(rooms).select("id")},
    )
    return Dormitory(rooms, materialize(students, "students"))


def filter_valid_rows(flagged: Dormitory) -> Dormitory:
    """Return the rows with no violations, converted to the storage schema."""
    rooms, students = map(constraints.accepted, flagged)
    return Dormitory(rooms.select("id", "name"), _to_storage_schema(students))


def filter_valid_rooms(raw_rooms: DataFrame) -> DataFrame:
    """Return the valid rooms in one aggregation, for queries that need no rejection reasons."""
    flagged_df = raw_rooms.select(
        "id", "name", constraints.passes(room_column_rules()).alias("sound")
    )
    return constraints.filter_unique_keys(flagged_df, "id").where("sound").drop("sound")


def prevalidate_students(raw_students: DataFrame) -> DataFrame:
    """Drop invalid students, deferring the foreign key check to a later join with valid rooms."""
    is_valid = constraints.passes([*student_column_rules(), sex_rule()])
    flagged_df = _to_storage_schema(raw_students.withColumn("sound", is_valid), "sound")
    return constraints.filter_unique_keys(flagged_df, "id").where("sound").drop("sound")


def _to_storage_schema(students: DataFrame, *extra_cols: str) -> DataFrame:
    birthday = parse_iso_wall_clock("birthday").alias("birthday")
    return students.select(
        "id", "name", birthday, F.col("room").alias("room_id"), "sex", *extra_cols
    )
