"""Tests for streaming jobs, restarted as new files arrive. All input data is synthetic."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallymill.functions.times import DAY
from tallymill.plans.logs.queries import operations_rules
from tallymill.plans.logs.rules import AlertSettings, Rule, evaluate_rules
from tallymill.plans.rentals import sql as rentals_sql
from tallymill.plans.rentals.tables import RentalTables
from tallymill.sources.csv_files import string_schema
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.alerts import (
    AlertStream,
    LiveAlerts,
    DeduplicatedAlerts,
    read_log_stream,
)
from tallymill.streaming.base import damaged_records, read_file_stream
from tallymill.streaming.bundle_status import BundleStatus
from tallymill.streaming.ingest import ParquetIngest
from tallymill.streaming.quarantine import QuarantiningIngest, read_line_stream
from tallymill.streaming.revenue import CategoryRevenue
from tallymill.streaming.reviews import DailyScores
from tallymill.streaming.windows import FinalizedMinuteCounts, LiveMinuteCounts
from tests.log_lines import NUMBERED_LOG_SCHEMA, START, at, errors, add_line_numbers
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    rows,
    values,
    write_csv_file,
)


class Inbox:
    """A landing directory for CSV files, exposed as a streaming source."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.folder = folder
        self._names = schema.names
        self._numbers = count()
        self.stream = read_file_stream(spark, str(folder), schema, files_per_batch=1)

    def receive(self, records: list[dict]):
        """Write the records to a new CSV file and return the streaming DataFrame."""
        write_csv_file(self.folder / f"{next(self._numbers)}.csv", self._names, records)
        return self.stream


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def log(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox", NUMBERED_LOG_SCHEMA)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after its first merge, before Spark commits the batch."""
    original_merge = MergeTable.merge

    def merge_and_crash(*args):
        original_merge(*args)
        raise OSError("stopped")

    def run_until_crash(job, stream_df) -> None:
        with monkeypatch.context() as patch:
            patch.setattr(MergeTable, "merge", merge_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job.catch_up(stream_df)

    return run_until_crash


def test_files_are_ingested_exactly_once_in_bounded_batches(spark, folder, log):
    log.receive(errors(2, 0))
    progress = ParquetIngest(spark, folder).catch_up(log.receive(errors(3, 0)))
    assert sorted(update.numInputRows for update in progress) == [2, 3]
    ParquetIngest(spark, folder).catch_up(log.receive(errors(4, 0)))
    assert ParquetIngest(spark, folder).read(NUMBERED_LOG_SCHEMA).count() == 9


def test_running_job_processes_new_files(spark, folder, log):
    job = AlertStream(spark, folder)
    query = job.start(log.receive(errors(11, 0)), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and job.alerts().count() == 2
    finally:
        query.stop()


def test_alert_log_has_one_entry_per_alert_with_latest_count(spark, folder, log, crash):
    def read_alert_log() -> list[str]:
        return sorted(values(spark.read.text(f"{folder}/alert_log").select("value")))

    template = "ALERT >>> [errors_per_time] - Detected {} fatal errors at {}"
    month_secs = 30 * 86400
    AlertStream(spark, folder).catch_up(log.receive(errors(6, 0, None)))
    log.receive(errors(11, month_secs, None))
    AlertStream(spark, folder).catch_up(log.receive(errors(6, 59, None)))
    assert read_alert_log() == [
        template.format(11, at(month_secs)),
        template.format(12, START),
    ]

    AlertStream(spark, folder).flush()
    crash(AlertStream(spark, folder), log.receive(errors(1, 1, None)))
    AlertStream(spark, folder).catch_up(log.stream)
    for _ in range(2):
        assert read_alert_log() == [
            template.format(11, at(month_secs)),
            template.format(13, START),
        ]
        alerts_df = AlertStream(spark, folder).flush()
    assert sorted(values(alerts_df.select("timestamp"))) == [START, at(month_secs)]


def test_custom_rules_match_batch_alerts_after_each_restart(spark, folder, log):
    rules, all_lines = operations_rules(), []
    for second in (0, 599, 600):
        lines = errors(7, second, model="m")
        lines += errors(3, second, severity="Warning", country_code="NA")
        job = AlertStream(spark, folder, rules=rules)
        all_lines = all_lines + lines
        job.catch_up(log.receive(lines))
        assert_rows(
            job.alerts(),
            rows(evaluate_rules(make_df(spark, NUMBERED_LOG_SCHEMA, all_lines), rules)),
        )
    assert job.alerts().count() == len(rules)


def test_malformed_records_are_counted_and_quarantined(spark, folder, log):
    job = AlertStream(spark, folder)
    log.receive(errors(11, 0, None, error_message="two\nlines"))
    with (log.folder / "0.csv").open("a", newline="") as file:
        file.write('1,too few\r\n2,"cut off')
    assert sum(map(damaged_records, job.catch_up(log.stream))) == 2
    assert sum(map(damaged_records, job.catch_up(log.receive(errors(1, 0, None))))) == 0

    assert values(job.alerts().select("count")) == [12]
    malformed_rows = rows(spark.read.parquet(job.damaged).select("damage.*"))
    assert [(raw.strip(), file[-5:]) for raw, file in sorted(malformed_rows)] == [
        ("1,too few", "0.csv"),
        ('2,"cut off', "0.csv"),
    ]


def test_unclosed_quote_in_last_field_counts_as_malformed(spark, folder, log):
    (log.folder / "0.csv").write_text(f'header\n{"," * 23}"17\n{"," * 23}18\n')
    progress = ParquetIngest(spark, folder).catch_up(
        read_log_stream(spark, str(log.folder))
    )
    assert list(map(damaged_records, progress)) == [1]


def test_malformed_lines_are_quarantined_without_affecting_valid_records(
    spark, tmp_path, folder
):
    files = {
        "0.csv": 'x,y\n1,"open\n 2 ,"a""\\,"\n3\n',
        "1.csv": "x,y\r\n4,b,c\r\nx,y\r\n#,\r\n",
    }
    (tmp_path / "lines").mkdir()
    for name, text in files.items():
        (tmp_path / "lines" / name).write_bytes(text.encode())
        job = QuarantiningIngest(spark, folder, ["x", "y"])
        job.catch_up(read_line_stream(spark, f"{tmp_path}/lines"))

    assert_rows(job.stored(), [(" 2 ", 'a"\\,'), ("x", "y"), ("#", None)])
    assert sorted(
        (raw, file[-5:], reason) for raw, file, reason in rows(job.quarantined())
    ) == [
        ('1,"open', "0.csv", "open_quote"),
        ("3", "0.csv", "too_few_fields"),
        ("4,b,c", "1.csv", "too_many_fields"),
    ]


def test_each_rule_alerts_when_its_own_window_closes(spark, folder, log):
    daily_rule = Rule("never", "{count}", F.col("severity") == "Fatal", DAY, 0)
    job = LiveAlerts(
        spark, folder, AlertSettings(extra_rules=[daily_rule]), wait="0 seconds"
    )
    log_snapshots = []
    for lines in (errors(6, 0), errors(5, 1) + errors(1, 60), errors(1, 3600, None)):
        job.catch_up(log.receive(lines))
        log_snapshots.append(sorted(values(spark.read.text(job.alert_log))))

    minute_alert = (
        "ALERT >>> [errors_per_time] - Detected 11 fatal errors at 2024-03-01 00:00:00"
    )
    hour_alert = (
        "ALERT >>> [errors_per_time_and_attribute]"
        " - Attribute 'app' has 12 errors at 2024-03-01 00:00:00"
    )
    assert log_snapshots == [[], [minute_alert], [minute_alert, hour_alert]]


def test_evaluate_rules_supports_streaming_dataframes(spark, folder, log):
    alerts_df = evaluate_rules(log.receive(errors(11, 0)), AlertSettings().rules())
    writer = alerts_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", folder
    )
    writer.start(
        format="memory", outputMode="complete", queryName="alerts"
    ).awaitTermination()
    assert values(spark.table("alerts").select("count")) == [11, 11]


def test_redelivered_lines_are_deduplicated_after_crash(spark, folder, log, crash):
    lines = [line for code in "abc" for line in errors(1, 0, error_code=code)]
    shifted_field_lines = errors(1, 0, error_message="a")
    job = DeduplicatedAlerts(spark, folder)
    crash(job, log.receive(add_line_numbers(lines + lines[:1])))
    job.catch_up(log.receive(add_line_numbers(lines + shifted_field_lines, first=10)))
    assert_rows(job.alerts(threshold=0), [(START, "app", 4)])


def test_deduplication_is_independent_of_processing_time(
    spark, folder, log, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(START))
    job = DeduplicatedAlerts(spark, folder)
    for _ in range(2):
        job.catch_up(log.receive(errors(1, 0)))
    assert_rows(job.alerts(threshold=0), [(START, "app", 1)])


def test_watermark_bounds_deduplication_state(spark, folder, log):
    job = DeduplicatedAlerts(spark, folder, horizon="1 hour")
    progress = job.catch_up(log.receive(errors(2, 0) + errors(1, 1) + errors(1, 86400)))
    assert progress[-1].stateOperators[0].numRowsTotal == 1
    assert_rows(job.alerts(threshold=1), [(START, "app", 2)])


def test_minute_window_is_emitted_and_evicted_when_later_window_starts(
    spark, folder, log
):
    job = FinalizedMinuteCounts(spark, folder)
    job.catch_up(log.receive(errors(6, 10) + errors(1, 600, severity="Info")))
    assert_rows(job.read(), [])
    progress = job.catch_up(log.receive(errors(5, 10) + errors(1, 60)))
    assert_rows(job.read(), [(START, 11, True)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert progress[-1].stateOperators[0].numRowsTotal == 1


def test_only_errors_past_ten_minute_watermark_are_reported_as_dropped(
    spark, folder, log, crash
):
    job = LiveMinuteCounts(spark, folder)
    crash(job, log.receive(errors(1, 0) + errors(2, 3600)))
    assert job.catch_up_counting_drops(log.stream) == 0
    assert job.catch_up_counting_drops(log.receive(errors(4, 3001) + errors(7, 0))) == 7
    assert job.catch_up_counting_drops(log.stream) == 0
    assert_rows(job.read(), [(START, 1), (at(3000), 4), (at(3600), 2)])


def test_bundle_status_recovers_from_crash_between_table_merges(
    spark, folder, log, crash
):
    job = BundleStatus(spark, folder)
    latest_errors = errors(1, 7200.9, error_code="first") + errors(
        1, 7200.1, error_code="second"
    )
    job.catch_up(log.receive(add_line_numbers(errors(10, 0) + latest_errors)))
    assert_rows(job.read(), [("app", 12, 0, at(7200), "second")])

    crash(job, log.receive(add_line_numbers(errors(1, 5, error_code="late"), first=20)))
    job.catch_up(
        log.receive(add_line_numbers(errors(1, 6) + errors(1, 0, "other"), first=30))
    )
    assert_rows(
        job.read(), [("app", 14, 1, at(7200), "second"), ("other", 1, 0, START, None)]
    )


def test_daily_scores_merge_late_data_and_quarantine_bad_timestamps(
    spark, tmp_path, folder, crash
):
    inbox = Inbox(
        spark, tmp_path / "inbox", string_schema(["content", "score", "posted_at"])
    )

    def make_review(score: str, posted_at: str) -> dict:
        return {"content": "two\nlines", "score": score, "posted_at": posted_at}

    job = DailyScores(spark, folder)
    first_batch = [
        make_review("5", "2020-1-1 23:59:59"),
        make_review("five", "2024-1-1 0:0:0"),
    ]
    first_batch.append(make_review("1", "soon"))
    crash(job, inbox.receive(first_batch))
    (inbox.folder / "nothing.csv").touch()
    inbox.receive([])
    job.catch_up(inbox.receive([make_review("2", "2020-01-01 00:00:00")]))

    assert_rows(
        job.read(), [(datetime(2020, 1, 1), 2, 3.5), (datetime(2024, 1, 1), 1, None)]
    )
    assert_rows(
        spark.read.parquet(job.quarantine).drop("batch"), [("two\nlines", "1", "soon")]
    )


def test_streaming_revenue_matches_batch_totals(spark, tmp_path, folder, awkward_dir):
    tables = RentalTables.from_folder(spark, awkward_dir)
    payments = rows(tables.payments)
    schema = tables.payments.schema
    job = CategoryRevenue(spark, folder, tables)
    for batch in (payments[:100], [], payments[100:]):
        make_df(spark, schema, batch).write.mode("append").parquet(f"{tmp_path}/inbox")
        job.catch_up(read_file_stream(spark, f"{tmp_path}/inbox", schema, "parquet"))
    assert_matches_sql(job.read(), awkward_dir, rentals_sql.PAYMENT_TOTALS_PER_CATEGORY)
