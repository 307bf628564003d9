"""The review ETL job: source CSV -> staged CSV -> document collection -> reports."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import NULL_MARKERS
from tallymill.functions.times import parse_timestamp
from tallymill.plans.reviews import reports
from tallymill.plans.reviews.cleaning import (
    TIME_COLUMN,
    apply_if_present,
    to_documents,
    sort_by_time,
    clean_reviews,
    missing_value_report,
)
from tallymill.session import temporary_settings
from tallymill.sources import filesystem
from tallymill.sources.csv_files import (
    may_have_unclosed_quote,
    read_csv_as_text,
    require_closed_quotes,
    write_csv,
)
from tallymill.sources.gate import SourceError, reporting_unreadable, require_source
from tallymill.sources.json_files import DocumentCollection
from tallymill.sources.tables import row_counts, write_results
from tallymill.workspace import kept_on_disk, materialize

logger = logging.getLogger(__name__)

STAGED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Marker file written to the staging directory once all downstream steps have finished.
CONSUMED_MARKER = "_CONSUMED"

MISSING_REPORT = "missing_values"


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Parse and materialize the source. Raise ``SourceError`` if missing, empty or malformed."""
    require_source(spark, source)
    observation = Observation()
    with reporting_unreadable(source):
        records = read_csv_as_text(spark, source)
        suspect_count = F.count_if(may_have_unclosed_quote(records.columns)).alias(
            "suspects"
        )
        raw_reviews = materialize(
            records.observe(observation, suspect_count), "reviews"
        )
    if observation.get["suspects"]:
        require_closed_quotes(spark, source)
    return raw_reviews


@contextmanager
def shared_source(
    spark: SparkSession, source: str, time_column: str = TIME_COLUMN
) -> Iterator[DataFrame]:
    """Yield the raw reviews in time order, parsed and sorted once for all jobs in the block."""
    sorted_reviews = sort_by_time(read_source(spark, source), time_column)
    # Let Spark coalesce small partitions of cached data, or each would be staged as its own file.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with temporary_settings(spark, coalesce_conf), kept_on_disk(sorted_reviews):
        yield sorted_reviews


def stage_reviews(
    spark: SparkSession,
    source: str,
    staging_dir: str,
    time_column: str = TIME_COLUMN,
    null_markers: Sequence[str] = NULL_MARKERS,
    sorted_reviews: DataFrame | None = None,
) -> None:
    """Overwrite ``staging_dir`` with the cleaned reviews, sorted by time across its CSV files.

    An unreadable source raises ``SourceError`` before ``staging_dir`` is modified. The success
    marker is written only after the last file. To avoid parsing and sorting again, pass the
    ``shared_source`` for the same source and time column as ``sorted_reviews``.
    """
    filesystem.require_source_outside_target(spark, source, staging_dir)
    if sorted_reviews is None:
        sorted_reviews = sort_by_time(read_source(spark, source), time_column)
    # Clean after sorting, or the sort's sampling pass would cause every text to be cleaned twice.
    cleaned_reviews = clean_reviews(sorted_reviews, time_column, null_markers)
    write_csv(cleaned_reviews, staging_dir, timestampFormat=STAGED_TIME_FORMAT)
    logger.info("Staged the cleaned reviews in %s.", staging_dir)


def read_staged(
    spark: SparkSession, staging_dir: str, time_column: str = TIME_COLUMN
) -> DataFrame:
    """Read staged reviews and parse timestamps. Raise ``SourceError`` if missing or incomplete."""
    if not filesystem.has_success_marker(spark, staging_dir):
        raise SourceError(
            f"The staged reviews in {staging_dir} are missing or incomplete."
        )
    return apply_if_present(
        read_csv_as_text(spark, staging_dir), {time_column: parse_timestamp}
    )


def load_documents(
    spark: SparkSession,
    staging_dir: str,
    collection: DocumentCollection,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Overwrite the collection with one typed document per staged review and read it back."""
    documents = to_documents(read_staged(spark, staging_dir, time_column))
    if collection.path:
        filesystem.require_source_outside_target(spark, staging_dir, collection.path)
    observation = Observation()
    collection.replace(documents.observe(observation, F.count("*").alias("documents")))
    logger.info("Loaded %d documents.", observation.get["documents"])
    return collection.read(spark, documents.schema)


@dataclass(frozen=True)
class ReviewJob:
    """End-to-end job that turns the ``source`` CSV into three reports in ``report_dir``.

    A value is missing if it is null, empty or exactly one of ``missing_words``.
    """

    source: str
    staging: str
    collection: DocumentCollection
    report_dir: str
    time_column: str = TIME_COLUMN
    missing_words: Sequence[str] = NULL_MARKERS

    def run(
        self,
        spark: SparkSession,
        sorted_reviews: DataFrame | None = None,
        report_missing: bool = False,
    ) -> DataFrame:
        """Run the job and return the ``row_count`` of each ``stage`` after the source.

        If a previous run stopped after staging, resume from the staged data without reading the
        source. Jobs with the same source and time column can reuse one ``shared_source`` by
        passing it as ``sorted_reviews``.

        ``report_missing`` also writes the ``missing_values`` report, sharing the other reports'
        read of the collection. That report always requires the source.
        """
        marker_path = f"{self.staging}/{CONSUMED_MARKER}"
        if filesystem.has_success_marker(spark, self.staging) and not filesystem.exists(
            spark, marker_path
        ):
            logger.info("Resuming from the reviews staged in %s.", self.staging)
        else:
            stage_reviews(
                spark,
                self.source,
                self.staging,
                self.time_column,
                self.missing_words,
                sorted_reviews,
            )

        documents = load_documents(
            spark, self.staging, self.collection, self.time_column
        )
        results = self._reports(documents)
        if report_missing:
            results[MISSING_REPORT] = self.missing_values(
                spark, sorted_reviews, documents
            )
        # Only these two reports parse every column, so persisting helps only when both run.
        should_persist = {"short_comments", MISSING_REPORT} <= results.keys()
        with kept_on_disk(documents) if should_persist else nullcontext():
            written_reports = write_results(spark, results, self.report_dir)
        logger.info(
            "Wrote %s to %s.",
            ", ".join(written_reports) or "no report",
            self.report_dir,
        )
        filesystem.create_text(spark, marker_path, "")

        stages = {
            "staged": read_staged(spark, self.staging),
            "collection": documents,
            **written_reports,
        }
        return row_counts(stages).withColumnRenamed("name", "stage")

    def missing_values(
        self,
        spark: SparkSession,
        raw_reviews: DataFrame | None = None,
        documents: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``missing_value_report`` for the source and stored collection after a run.

        Each is re-read unless passed in as ``raw_reviews`` or ``documents``, respectively.
        """
        if documents is None:
            schema = to_documents(
                read_staged(spark, self.staging, self.time_column)
            ).schema
            documents = self.collection.read(spark, schema)
        if raw_reviews is None:
            raw_reviews = read_csv_as_text(spark, self.source)
        return missing_value_report(raw_reviews, documents, self.missing_words)

    def _reports(self, documents: DataFrame) -> dict[str, DataFrame]:
        """Build the reports whose required columns are present in ``documents``."""
        results = {}
        if "content" in documents.columns:
            results["top_comments"] = reports.top_comments(documents)
            results["short_comments"] = reports.short_comments(documents)
        if {"score", self.time_column} <= set(documents.columns):
            results["daily_score"] = reports.daily_score(documents, self.time_column)
        return results
