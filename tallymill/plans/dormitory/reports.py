"""Four reports on valid rooms and students, all derived from the same per-room statistics.

Students are aggregated before the join to rooms, so even a large room is one row in the join.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_of, all_not_null
from tallymill.functions.times import age_years
from tallymill.operators.groups import group_by_non_null
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k
from tallymill.plans.dormitory.rules import SEXES, Dormitory


def room_statistics(dormitory: Dormitory, as_of: datetime) -> DataFrame:
    """Return ``id``, ``name``, ``student_count``, ``avg_age``, ``age_diff`` and ``mixed`` per room.

    Ages are completed years at ``as_of``. Empty rooms have a count of 0 and null for other metrics.
    """
    age = age_years("birthday", as_of)
    room_stats = group_by_non_null(dormitory.students, "room_id").agg(
        F.count("*").alias("student_count"),
        F.avg(age).alias("avg_age"),
        (F.max(age) - F.min(age)).alias("age_diff"),
        all_of(F.bool_or(F.col("sex") == sex) for sex in SEXES).alias("mixed"),
    )
    return (
        dormitory.rooms.select("id", "name")
        .join(room_stats.withColumnRenamed("room_id", "id"), "id", "left")
        .fillna({"student_count": 0})
    )


def room_counts(room_stats: DataFrame) -> DataFrame:
    """Return the student count per room, including empty rooms, ordered by id."""
    return room_stats.select("id", "name", "student_count").orderBy("id")


def youngest_rooms(room_stats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` occupied rooms with the lowest average age."""
    occupied_rooms = room_stats.where(all_not_null("avg_age")).select(
        "id", "name", "avg_age"
    )
    return top_k(occupied_rooms, limit, "avg_age", "id", lowest=True)


def age_gaps(room_stats: DataFrame) -> DataFrame:
    """Return the age gap in years between each occupied room's oldest and youngest student."""
    return room_stats.where(all_not_null("age_diff")).select("id", "name", "age_diff")


def widest_age_gaps(room_stats: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` rooms with the largest age gaps."""
    return top_k(age_gaps(room_stats), limit, "age_diff", "id")


def mixed_rooms(room_stats: DataFrame) -> DataFrame:
    """Return the rooms with students of both sexes."""
    return room_stats.where("mixed").select("id", "name")


def roster(dormitory: Dormitory) -> DataFrame:
    """Return all students with their ``room_name``, which is null if no room is assigned."""
    rooms = dormitory.rooms.select(
        F.col("id").alias("room_id"), F.col("name").alias("room_name")
    )
    students = dormitory.students
    return lookup_join(students, rooms, "room_id", "left").select(
        *students.columns, "room_name"
    )
