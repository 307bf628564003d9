"""Tests for the batch alert job, log storage and analyses with no exact SQL equivalent."""

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.functions.times import DAY, MINUTE
from tallymill.plans.logs import analysis, queries, spikes, sql
from tallymill.plans.logs.job import ALERT_COLUMNS, run_alert_job
from tallymill.plans.logs.records import LOG_COLUMNS, LOG_SCHEMA
from tallymill.plans.logs.rules import AlertSettings, Rule, evaluate_rules
from tallymill.plans.logs.storage import DailyLog, MinuteCounts
from tallymill.sources.gate import SourceError
from tests.log_lines import START, at, errors
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    make_df,
    largest_partition_share,
    physical_plan,
    rows,
    run_duckdb_query,
    values,
    write_csv_file,
)


@pytest.mark.parametrize("multiline", [True, False])
def test_alerts_only_on_windows_above_threshold(spark, tmp_path, multiline):
    at_threshold = errors(10, 0, "ten") + errors(5, 0, "ten", severity="error")
    across_boundary = errors(6, 119.999999) + errors(6, 120)
    latest_without_bundle = errors(11, 7200, None) + errors(1, 7200, date="pending")
    lines = at_threshold + across_boundary + latest_without_bundle
    for part in (0, 1):
        write_csv_file(tmp_path / "log" / f"{part}.csv", LOG_COLUMNS, lines[part::2])

    for _ in range(2):
        alerts_df = run_alert_job(
            spark, f"{tmp_path}/log", f"{tmp_path}/alerts", multiline=multiline
        )

    expected = [
        (
            "errors_per_time",
            "Detected 11 fatal errors at 2024-03-01 02:00:00",
            at(7200),
        ),
        (
            "errors_per_time_and_attribute",
            "Attribute 'app' has 12 errors at 2024-03-01 00:00:00",
            START,
        ),
    ]
    assert_rows(alerts_df, expected)
    expected_lines = [
        (f"ALERT >>> [{rule}] - {message}",) for rule, message, _ in expected
    ]
    assert_rows(spark.read.text(f"{tmp_path}/alerts"), expected_lines * 2)


def test_custom_settings_apply_and_alerts_stay_single_line(spark, tmp_path):
    fields = {"severity": "Fatal", "os": "a\nALERT >>> forged"}
    lines = [
        fields | {"sdk_date": f"3/1/2024 {time}"} for time in ("0:0:1", "12:04:00 SA")
    ]
    settings = AlertSettings(
        time_column="sdk_date",
        error_level="Fatal",
        threshold=1,
        window=5 * MINUTE,
        attribute="os",
        attribute_window=DAY,
    )
    path = write_csv_file(tmp_path / "log.csv", LOG_COLUMNS, lines)
    alerts_df = run_alert_job(spark, path, f"{tmp_path}/alerts", settings)
    assert values(alerts_df.select("timestamp")) == [START, START]
    assert spark.read.text(f"{tmp_path}/alerts").count() == 2


def test_missing_or_unreadable_log_raises_source_error(spark, tmp_path, sample_dir):
    # Synthetic files whose contents do not match their extensions.
    (tmp_path / "log.csv.gz").write_text("plain text")
    (tmp_path / "zeros.csv").write_bytes(bytes([0, 1]) * 50)
    pq.write_table(
        pq.read_table(f"{sample_dir}/app_logs.parquet"), tmp_path / "parquet.csv"
    )
    unreadable_cases = [(path.name, "cannot be read") for path in tmp_path.iterdir()]
    for name, expected_error in (("absent.csv", "does not exist"), *unreadable_cases):
        with pytest.raises(SourceError, match=expected_error):
            run_alert_job(spark, f"{tmp_path}/{name}", f"{tmp_path}/alerts")
    assert not (tmp_path / "alerts").exists()


@pytest.mark.parametrize(
    "line", [b'1,"cut', b"," * 23 + b'"17', b"," * 24, b"PAR1\x00\x15\xff"]
)
def test_malformed_line_raises_instead_of_silently_dropping_alerts(
    spark, tmp_path, line
):
    # A synthetic corrupt record, followed by enough errors to trigger an alert.
    path = tmp_path / "log.csv"
    write_csv_file(path, LOG_COLUMNS, errors(20, 0))
    path.write_bytes(path.read_bytes().replace(b"\r\n", b"\r\n" + line + b"\r\n", 1))
    with pytest.raises(SourceError, match="cannot be read"):
        run_alert_job(spark, str(path), f"{tmp_path}/alerts")
    assert not (tmp_path / "alerts").exists()


def test_rules_share_one_pruned_scan_and_one_shuffle(spark, sample_dir):
    rules = AlertSettings(extra_rules=queries.operations_rules()).rules()
    plan = executed_plan(
        evaluate_rules(queries.read_log_table(spark, sample_dir), rules)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "error_message" not in plan


def test_duplicate_rule_names_are_rejected(spark):
    rule = Rule("twice", "{count}", F.lit(True), MINUTE, 0)
    with pytest.raises(ValueError, match="same name"):
        evaluate_rules(make_df(spark, LOG_SCHEMA, []), [rule, rule])


def test_sliding_window_crosses_minute_boundaries_and_is_half_open(spark):
    lines = [
        line for second in (30, 89.999999, 600, 660) for line in errors(6, second, None)
    ]
    bursts_df = spikes.sliding_bursts(make_df(spark, LOG_SCHEMA, lines))
    assert_rows(bursts_df, [("any_minute", "all", at(60), 12)])


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_minute_is_scanned_once_and_split_across_partitions(spark, stored_steps):
    date_expr = "if(id < 3000, format_string('0.%04d', id), string(id * 100)) AS date"
    log_df = spark.range(9000).selectExpr(
        "'Error' AS severity", "'' AS bundle_id", date_expr
    )
    bursts_df = spikes.sliding_bursts(log_df, slice_rows=100)
    assert_rows(bursts_df.select("peak_errors"), [(3000,)])
    [step] = stored_steps
    assert (step.plan + physical_plan(bursts_df)).count("Range (") == 1
    assert largest_partition_share(step.rows) < 0.16


def test_hour_not_above_threshold_ends_incident(spark):
    lines = errors(11, 0) + errors(15, 3600) + errors(10, 7200) + errors(12, 10800)
    assert_rows(
        spikes.incidents(make_df(spark, LOG_SCHEMA, lines)),
        [("app", START, at(7200), 26, 15), ("app", at(10800), at(14400), 12, 12)],
    )


def test_anomaly_detection_finds_injected_outages_and_ignores_daily_peaks(spark):
    rng = np.random.default_rng(5)
    outages = {("busy", 5 * 24 + 3): 25, ("quiet", 8 * 24 + 20): 8}
    lines = []
    for hour in range(14 * 24):
        for bundle, rate in (("busy", 30 if hour % 24 >= 18 else 1), ("quiet", 0.1)):
            lines += errors(
                outages.get((bundle, hour), rng.poisson(rate)), hour * 3600, bundle
            )

    anomalies_df = spikes.detect_anomalous_hours(make_df(spark, LOG_SCHEMA, lines))
    detected = set(rows(anomalies_df.select("bundle_id", "window_start")))
    injected = {(bundle, at(hour * 3600)) for bundle, hour in outages}
    assert injected <= detected
    assert len(detected - injected) <= 0.005 * 2 * 14 * 24


def test_anomaly_detection_bounds_false_alarm_rate_on_overdispersed_counts(spark):
    rng = np.random.default_rng(6)
    false_alarm_rate = 1e-3
    bursts = rng.poisson(np.geomspace(0.05, 3, 60)[:, None], (60, 14 * 24))
    counts = bursts + rng.negative_binomial(bursts + 1e-9, 1 / 6)
    counts[30, 100] = 5000
    records = [
        (str(bundle), hour, int(n)) for (bundle, hour), n in np.ndenumerate(counts)
    ]
    log_df = make_df(spark, "bundle_id string, hour int, n int", records).selectExpr(
        "bundle_id",
        "string(hour * 3600) AS date",
        "explode(array_repeat('Error', n)) AS severity",
    )
    *false_alarms, outage = sorted(
        rows(
            spikes.detect_anomalous_hours(log_df, false_alarm_rate)[
                "errors", "dispersion"
            ]
        )
    )
    # Bursts with a mean length of m have a dispersion of 2m - 1.
    assert outage == (5000, pytest.approx(11, rel=0.2))
    assert len(false_alarms) <= false_alarm_rate * counts.size


def test_expected_errors_use_leave_one_out_baseline(spark):
    baseline = [line for day in (1, 2, 3) for line in errors(2, day * 86400)]
    ignored = errors(9, 0, date="pending") + errors(9, 0, severity=None)
    result_df = spikes.expected_errors(
        make_df(spark, LOG_SCHEMA, errors(500, 0) + baseline + ignored)
    )
    assert_rows(result_df.where("errors > 2"), [("app", START, 500, 2.0)])


def test_anomaly_detection_requires_bundle_id_and_multiple_hours(spark):
    for lines in (
        [],
        errors(50, 0),
        errors(50, 0, None) + errors(50, 0, "") + errors(1, 3600),
    ):
        assert_rows(
            spikes.detect_anomalous_hours(make_df(spark, LOG_SCHEMA, lines)), []
        )


def test_device_estimates_are_close_to_exact_counts(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        estimated = sorted(rows(queries.affected_devices(spark, data_dir)))
        exact = sorted(run_duckdb_query(data_dir, sql.AFFECTED_DEVICES_EXACT))
        assert [row[:3] for row in estimated] == [row[:3] for row in exact]
        assert all(abs(a[3] - b[3]) <= 0.05 * b[3] for a, b in zip(estimated, exact))


def test_overall_device_count_deduplicates_across_days(spark):
    log_df = spark.range(150_000).selectExpr(
        "'Error' AS severity",
        "'app' AS bundle_id",
        "CAST(id DIV 50000 * 86400 AS string) AS date",
        "CAST(id % 60000 AS string) AS adv_id",
    )
    device_counts = dict(
        rows(analysis.affected_devices(log_df).select("period", "devices"))
    )
    daily_counts = dict.fromkeys(("1970-01-01", "1970-01-02", "1970-01-03"), 50_000)
    assert device_counts == pytest.approx({"all": 60_000, **daily_counts}, rel=0.03)


def test_device_clock_alerts_and_stored_aggregates_match_sql(
    spark, tmp_path, awkward_dir
):
    log_df = queries.read_log_table(spark, awkward_dir)
    alerts_df = evaluate_rules(log_df, AlertSettings().rules(), "sdk_date").select(
        *ALERT_COLUMNS
    )
    assert_matches_sql(alerts_df, awkward_dir, sql.DEVICE_CLOCK_ALERTS)

    daily_log = DailyLog(spark, f"{tmp_path}/days")
    minute_counts = MinuteCounts(spark, f"{tmp_path}/minutes")
    daily_log.replace(log_df)
    minute_counts.merge(log_df, "all")
    assert_matches_sql(daily_log.summary(), awkward_dir, sql.DAILY_SUMMARY)
    assert_matches_sql(minute_counts.read(), awkward_dir, sql.MINUTE_COUNTS)


def test_daily_log_is_fully_overwritten_and_quarantines_invalid_dates(spark, tmp_path):
    daily_log = DailyLog(spark, str(tmp_path))
    daily_log.replace(make_df(spark, LOG_SCHEMA, errors(1, 9 * 86400)))
    invalid_lines = errors(1, 0, date="pending", error_message=" kept ")
    daily_log.replace(
        make_df(
            spark, LOG_SCHEMA, errors(2, 86399) + errors(1, 86400, "") + invalid_lines
        )
    )

    expected_summary = [
        ("2024-03-01", 2, 2, 1),
        ("2024-03-02", 1, 1, 0),
        ("quarantine", 1, 1, 1),
    ]
    assert_rows(daily_log.summary(), expected_summary)
    assert_rows(
        daily_log.quarantined(), rows(make_df(spark, LOG_SCHEMA, invalid_lines))
    )
    second_day_df = daily_log.stored().where(F.col("day") == date(2024, 3, 2))
    assert values(second_day_df.select("logged_at")) == [at(86400)]


def test_minute_counts_merge_handles_late_and_replayed_batches(spark, tmp_path):
    batches = {"monday": errors(6, 0) + errors(1, 86400), "late": errors(5, 59)}
    for batch_id in ("late", "monday", "late"):
        MinuteCounts(spark, str(tmp_path)).merge(
            make_df(spark, LOG_SCHEMA, batches[batch_id]), batch_id
        )
    counts_df = MinuteCounts(spark, str(tmp_path)).read()
    assert_rows(counts_df, [(START, 11, True), (at(86400), 1, False)])
