"""Tests for timestamp parsing and arithmetic. The malformed timestamps are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tallymill.functions import times
from tests.support import evaluate, make_df, values


def check(spark, function, cases: dict, input_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, function, input_type, cases))) == cases


def test_parse_epoch_has_microsecond_precision(spark):
    valid_cases = {
        "0": datetime(1970, 1, 1),
        "1709020848.5": datetime(2024, 2, 27, 8, 0, 48, 500000),
        "9999999999.9999999": datetime(2286, 11, 20, 17, 46, 39, 999999),
    }
    invalid_inputs = [
        None,
        "",
        "1709020848000",
        "17.",
        ".5",
        "-1",
        "1e9",
        " 17",
        "17\n",
        "1,5",
    ]
    check(spark, times.parse_epoch, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_mixed_clock_handles_12_and_24_hour_formats(spark):
    valid_cases = {
        "2/28/2024 4:3:5": datetime(2024, 2, 28, 4, 3, 5),
        "02/28/2024 12:00:00": datetime(2024, 2, 28, 12),
        "3/10/2024 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "1/1/0001 0:0:0": datetime(1, 1, 1),
    }
    for suffix in ("AM", "PG", "SA"):
        valid_cases[f"1/2/2024 12:12:00 {suffix}"] = datetime(2024, 1, 2, 0, 12)
        valid_cases[f"1/2/2024 11:12:00 {suffix}"] = datetime(2024, 1, 2, 11, 12)
    for suffix in ("PM", "PTG", "CH"):
        valid_cases[f"12/12/2012 12:12:00 {suffix}"] = datetime(2012, 12, 12, 12, 12)
        valid_cases[f"12/12/2012 1:12:00 {suffix}"] = datetime(2012, 12, 12, 13, 12)
    invalid_inputs = [
        None,
        "",
        "2024-01-02 03:04:05",
        "2/30/2024 1:00:00",
        "1/2/0000 1:00:00",
    ]
    for time_of_day in (
        "15:04:05 PM",
        "0:04:05 AM",
        "1:04:05 pm",
        "24:00:00",
        "1:00:60",
        "1:00:00 ",
    ):
        invalid_inputs.append(f"1/2/2024 {time_of_day}")
    check(spark, times.parse_mixed_clock, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_timestamp_assumes_utc(spark):
    valid_cases = {"2024-3-10 2:30:0": datetime(2024, 3, 10, 2, 30)}
    invalid_inputs = [
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2023-02-29 00:00:00",
        "2024-03-10 2:30:0.5",
    ]
    check(spark, times.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_iso_dates_with_optional_time(spark):
    valid_cases = {
        "2004-05-31": datetime(2004, 5, 31),
        "2004-05-31 01:02:03": datetime(2004, 5, 31, 1, 2, 3),
        "2004-05-31T01:02:03.04": datetime(2004, 5, 31, 1, 2, 3, 40000),
    }
    invalid_inputs = [
        "2004-5-31",
        "2004-04-31",
        "2004-05-31T01:02",
        "2004-05-31T01:02:03.1234567",
    ]
    check(
        spark, times.parse_iso_wall_clock, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("birthday", "as_of", "age"),
    [
        (datetime(2000, 2, 28, 12), datetime(2026, 2, 28, 12), 26),
        (datetime(2000, 2, 28, 12, 0, 0, 1), datetime(2026, 2, 28, 12), 25),
        (datetime(2000, 2, 29), datetime(2026, 2, 28, 23, 59), 25),
        (datetime(2000, 2, 29), datetime(2026, 3, 1), 26),
        (datetime(2026, 9, 1), datetime(2026, 2, 28), 0),
        (datetime(2028, 2, 29), datetime(2026, 2, 28, 12), -2),
    ],
)
def test_age_counts_completed_years(spark, birthday, as_of, age):
    check(
        spark,
        lambda x: times.age_years(x, as_of),
        {birthday: age, None: None},
        "timestamp_ntz",
    )


def test_elapsed_seconds_floors_both_timestamps_and_ignores_dst(spark):
    intervals = [
        (datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 0, 0, 1, 100000)),
        (datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1970, 1, 1)),
        (datetime(2024, 3, 10, 4), datetime(2024, 3, 10, 1)),
        (datetime(2024, 1, 1), None),
    ]
    df = make_df(spark, "start timestamp_ntz, end timestamp_ntz", intervals)
    assert values(df.select(times.elapsed_seconds("start", "end"))) == [
        1,
        1,
        -10800,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            lambda x: times.window_start(x, 15 * times.MINUTE),
            datetime(1969, 12, 31, 1, 45),
        ),
        (lambda x: times.window_start(x, times.DAY), datetime(1969, 12, 31)),
        (times.utc_date, date(1969, 12, 31)),
        (times.utc_hour, 1),
        (times.format_utc, "1969-12-31 01:59:59"),
    ],
)
def test_timestamps_are_floored_in_utc(spark, function, expected):
    check(
        spark,
        function,
        {datetime(1969, 12, 31, 1, 59, 59, 999999): expected},
        "timestamp",
    )


@pytest.mark.parametrize("width", [timedelta(0), timedelta(seconds=1.5)])
def test_window_start_rejects_zero_or_fractional_second_width(spark, width):
    with pytest.raises(ValueError, match="whole seconds"):
        times.window_start("x", width)
