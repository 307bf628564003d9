"""Tests for the CLI, run against the test SparkSession."""

import json

import pytest

from tallymill.cli import main
from tallymill.plans.logs.records import LOG_COLUMNS
from tests.log_lines import errors
from tests.support import values, write_csv_file


@pytest.mark.parametrize(
    ("job", "alert_log"), [("alerts", "out"), ("alert-stream", "out/alert_log")]
)
def test_cli_options_configure_alert_rules(spark, tmp_path, job, alert_log):
    lines = errors(1, 0, None) + errors(1, 61, None)
    write_csv_file(tmp_path / "log" / "0.csv", LOG_COLUMNS, lines)
    arguments = [job, f"{tmp_path}/log", f"{tmp_path}/out"]
    assert main([*arguments, "--threshold", "1", "--window-seconds", "120"], spark) == 0
    assert values(spark.read.text(f"{tmp_path}/{alert_log}").select("value")) == [
        "ALERT >>> [errors_per_time] - Detected 2 fatal errors at 2024-03-01 00:00:00"
    ]


def test_watch_command_writes_alerts_for_closed_windows(spark, tmp_path):
    write_csv_file(
        tmp_path / "log" / "0.csv", LOG_COLUMNS, errors(11, 0) + errors(11, 60)
    )
    assert (
        main(
            ["watch", f"{tmp_path}/log", f"{tmp_path}/job", "--wait", "0 seconds"],
            spark,
        )
        == 0
    )
    assert spark.read.text(f"{tmp_path}/job/alert_log").count() == 1


def test_profile_command_prints_summary(spark, tmp_path, capsys):
    (tmp_path / "sample.csv").write_text("1,2,6")
    assert main(["profile", str(tmp_path), "--benchmark", "1"], spark) == 0
    assert "|2.0|2.0|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "arguments",
    [
        ["census", "{}/in", "{}/out"],
        ["reviews", "{}/in", "{}/staged", "{}/out"],
        ["dormitory", "{}/students", "{}/rooms", "json", "{}/out"],
    ],
)
def test_missing_source_returns_nonzero_exit_code(spark, tmp_path, arguments):
    assert main([argument.format(tmp_path) for argument in arguments], spark) == 1
    assert not any(tmp_path.iterdir())
