"""Ingest CSV files, quarantining malformed lines without losing the valid lines around them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.plans.logs.storage import STORED
from tallymill.sources.csv_files import csv_line_error, string_schema
from tallymill.streaming.base import FILES_PER_BATCH, StreamJob
from tallymill.workspace import unique_name


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream each ``raw`` line with its source ``file``, skipping headers and blank lines."""
    # Only the CSV reader can skip headers. A delimiter that never occurs keeps each line intact.
    raw_line_options = {
        "header": True,
        "sep": unique_name("\x01"),
        "quote": "",
        "escape": "",
    }
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    lines_df = reader.load(input_dir, "csv", "raw string", **raw_line_options)
    return lines_df.withColumn("file", F.col("_metadata.file_path"))


class QuarantiningIngest(StreamJob):
    """Append valid lines from ``read_line_stream`` to a table of ``columns``; quarantine the rest.

    Each line is one record, so an unclosed quote cannot consume subsequent records. Valid and
    quarantined rows are partitions of the same sink, so a batch commits both atomically. No shuffle
    is required.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        super().__init__(spark, folder)
        self._columns = columns
        self._output = f"{folder}/records"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        outcome = F.coalesce(
            csv_line_error(F.col("raw"), len(self._columns)), F.lit(STORED)
        )
        is_valid = F.col("outcome") == STORED
        parsed_fields = F.from_csv(
            "raw", string_schema(self._columns).toDDL(), {"escape": '"'}
        )
        quarantine_columns = (
            F.when(~is_valid, F.col(name)).alias(name) for name in ("raw", "file")
        )
        records_df = stream.withColumn("outcome", outcome).select(
            F.inline(F.array(F.when(is_valid, parsed_fields))),
            *quarantine_columns,
            "outcome",
        )
        writer = records_df.writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self._output)

    def outcomes(self) -> DataFrame:
        """Return all records so far with their ``outcome``: 'stored' or the rejection reason."""
        schema = string_schema([*self._columns, "raw", "file", "outcome"])
        return self.spark.read.schema(schema).parquet(self._output)

    def stored(self) -> DataFrame:
        """Return the valid records."""
        return (
            self.outcomes()
            .where(F.col("outcome") == STORED)
            .drop("raw", "file", "outcome")
        )

    def quarantined(self) -> DataFrame:
        """Return each malformed record's ``raw`` text, source ``file`` and rejection ``reason``."""
        malformed_df = self.outcomes().where(F.col("outcome") != STORED)
        return malformed_df.select("raw", "file", F.col("outcome").alias("reason"))
