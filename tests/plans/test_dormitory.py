"""Tests for the dormitory loads and export. All personal data here is synthetic."""

import json
from datetime import datetime

import pytest
from tallymill.plans.dormitory import sql
from tallymill.plans.dormitory.job import run_dormitory_job
from tallymill.plans.dormitory.queries import AS_OF
from tallymill.plans.dormitory.reports import roster
from tallymill.plans.dormitory.rules import Dormitory
from tallymill.workspace import unique_name
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, rows

ROOM = {"id": 1, "name": "\U0001d41a" * 100}
STUDENT = {
    "id": 1,
    "name": "Test Person",
    "birthday": "2004-05-31",
    "room": 1,
    "sex": "F",
}
STORED_STUDENT = (1, "Test Person", datetime(2004, 5, 31), 1, "F")


@pytest.fixture
def files(tmp_path):
    def write_inputs(students: list | str, rooms: list) -> tuple[str, str]:
        paths = tmp_path / "students.json", tmp_path / "rooms.json"
        for path, content in zip(paths, (students, rooms)):
            path.write_text(
                content if isinstance(content, str) else json.dumps(content, indent=4)
            )
        return tuple(map(str, paths))

    return write_inputs


def test_job_loads_or_rejects_every_row_and_builds_report(
    spark, tmp_path, files, awkward_dir
):
    tables = generate_edge_case_tables()
    namespace = unique_name("test")
    paths = files(tables["dorm_students"], tables["dorm_rooms"])
    report_df = run_dormitory_job(
        spark, *paths, "xml", f"{tmp_path}/report", namespace, as_of=AS_OF
    )
    assert_matches_sql(report_df, awkward_dir, sql.REPORT_ITEMS)

    stored_tables = Dormitory(
        spark.table(f"{namespace}.rooms"), spark.table(f"{namespace}.students")
    )
    assert_matches_sql(roster(stored_tables), awkward_dir, sql.ROSTER)
    assert_rows(
        spark.table(f"{namespace}.students_by_birthday"), rows(stored_tables.students)
    )
    for name, valid_df in stored_tables._asdict().items():
        rejected_df = spark.table(f"{namespace}.rejected_{name}")
        assert valid_df.count() + rejected_df.count() == len(tables[f"dorm_{name}"])


def test_unknown_output_format_fails_fast(spark):
    with pytest.raises(ValueError, match="json or xml"):
        run_dormitory_job(spark, "students.json", "rooms.json", "yaml", "report")
