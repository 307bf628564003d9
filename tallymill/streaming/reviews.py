"""Incrementally aggregate daily review scores as review files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.numbers import parse_whole_number
from tallymill.functions.times import DAY, parse_timestamp, utc_date, window_start
from tallymill.operators.groups import group_by_non_null
from tallymill.plans.reviews.cleaning import TIME_COLUMN
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.base import STREAM, StreamJob


class DailyScores(StreamJob):
    """Maintain daily counts and sums so that arbitrarily late reviews still update the average.

    Reviews with an unparseable timestamp are written as is to ``quarantine``, partitioned by batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time_column: str = TIME_COLUMN
    ):
        super().__init__(spark, folder)
        self.quarantine = f"{folder}/quarantine"
        self._time_column = time_column
        self._days = MergeTable(
            spark,
            f"{folder}/days",
            "date timestamp, reviews long, scores long, score_sum long",
            keys=["date"],
            combine=[
                F.sum(name).alias(name) for name in ("reviews", "scores", "score_sum")
            ],
            partition=F.year(utc_date("date")),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._apply)

    def _apply(self, reviews_df: DataFrame, batch_id: int) -> None:
        event_time = parse_timestamp(self._time_column)
        parsed_df = reviews_df.select(
            window_start(event_time, DAY).alias("date"),
            parse_whole_number("score").alias("score"),
        )
        daily_df = group_by_non_null(parsed_df, "date").agg(
            F.count("*").alias("reviews"),
            F.count("score").alias("scores"),
            F.sum("score").alias("score_sum"),
        )
        reviews_df.persist()
        try:
            invalid_df = reviews_df.where(event_time.isNull())
            invalid_df.write.mode("overwrite").parquet(
                f"{self.quarantine}/batch={batch_id}"
            )
            self._days.merge(daily_df, STREAM, batch_id)
        finally:
            reviews_df.unpersist()

    def read(self) -> DataFrame:
        """Return each day's ``date``, number of ``reviews`` and ``average_score``."""
        average_score = F.try_divide("score_sum", "scores").alias("average_score")
        return self._days.read().select("date", "reviews", average_score)
