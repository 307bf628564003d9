"""Every query with an exact answer, compared with its statement in DuckDB's SQL."""

import inspect
import re
from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import SparkSession

from tallymill.plans.dormitory import exploration as dormitory
from tallymill.plans.dormitory import sql as dormitory_sql
from tallymill.plans.reviews import exploration as reviews
from tallymill.plans.reviews import sql as reviews_sql
from tallymill.workspace import run_concurrently
from tests.support import assert_matches_sql, physical_plan

PLAN_PACKAGES = "census distribution dormitory integrity logs matrices rentals reviews vectors".split()

# Queries whose order of rows is part of the answer.
ORDERED_QUERIES = {
    "busiest_customers",
    "city_activity",
    "daily_score",
    "films_per_category",
    "first_lines",
    "payments_by_amount",
    "preview",
    "room_counts",
    "severity_counts",
    "sex_counts",
    "top_actors",
    "top_actors_in_category",
    "top_category_per_city",
    "top_comments",
    "widest_age_gaps",
    "youngest_rooms",
}

# Joins of all rows with all rows, and Python that runs one row at a time.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)

# Round trips through a sink, which must give back what went in.
ROUND_TRIPS = [
    (dormitory.stored_rooms, dormitory_sql.VALID_ROOMS),
    (dormitory.stored_students, dormitory_sql.VALID_STUDENTS),
    (dormitory.exported_as_json, dormitory_sql.REPORT_ITEMS),
    (dormitory.exported_as_xml, dormitory_sql.REPORT_ITEMS),
    (reviews.exported_as_csv, reviews_sql.FILLED),
    (reviews.exported_as_documents, reviews_sql.DOCUMENTS),
    (reviews.in_posting_order, reviews_sql.RAW),
]


def queries_with_sql():
    """Each query with the constant of the same name in its package's ``sql`` module."""
    for subject in PLAN_PACKAGES:
        package = f"tallymill.plans.{subject}"
        statements = vars(import_module(f"{package}.sql"))
        for module in filter(
            find_spec, (f"{package}.queries", f"{package}.exploration")
        ):
            for name, query in inspect.getmembers(
                import_module(module), inspect.isfunction
            ):
                if query.__module__ == module and name.upper() in statements:
                    yield query, statements[name.upper()]


CASES = [
    pytest.param(
        query, statement, id=f"{query.__module__.split('.')[2]}.{query.__name__}"
    )
    for query, statement in [*queries_with_sql(), *ROUND_TRIPS]
]


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, empty_dir) -> dict[str, SparkSession]:
    """A session per folder of tables, so that they can run side by side without sharing views."""
    return {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql_on_sample_awkward_and_empty_tables(
    spark, sessions, stored_steps, query, statement
):
    def check(data_dir: str) -> None:
        result = query(sessions[data_dir], data_dir)
        assert_matches_sql(
            result, data_dir, statement, query.__name__ in ORDERED_QUERIES
        )
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result))

    run_concurrently(spark, (partial(check, data_dir) for data_dir in sessions))
    assert not any(
        UNSCALABLE_OPERATOR_PATTERN.search(step.plan) for step in stored_steps
    )


def test_the_sessions_are_not_in_utc(sessions):
    zones = {
        session.conf.get("spark.sql.session.timeZone") for session in sessions.values()
    }
    assert zones == {"America/Los_Angeles"}
