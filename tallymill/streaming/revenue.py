"""Incrementally aggregate revenue per film category from a stream of payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.predicates import all_not_null
from tallymill.plans.rentals.reports import MONEY_TYPE
from tallymill.plans.rentals.tables import RentalTables, explode_categories
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.range_table import ROWS_PER_RANGE, RangeTable
from tallymill.streaming.base import STREAM, StreamJob

# Broadcast batches with at most this many rentals to avoid shuffling the stored lookup table.
MAX_BROADCAST_RENTALS = 500_000


class CategoryRevenue(StreamJob):
    """Count and sum payments per category, treating rentals, inventory and films as static.

    Their three-way join is computed once per job directory and stored range-partitioned by
    ``rental_id``. Each batch reads only the ranges that its payments reference.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: RentalTables,
        range_rows: int = ROWS_PER_RANGE,
    ):
        super().__init__(spark, folder)
        build_lookup = partial(tables.rentals_with_categories, "rental_id")
        self._categories = RangeTable(
            spark, f"{folder}/categories", "rental_id", build_lookup, range_rows
        )
        self._totals = MergeTable(
            spark,
            f"{folder}/totals",
            f"category_name string, payments long, revenue {MONEY_TYPE}",
            keys=["category_name"],
            combine=[
                F.sum("payments").alias("payments"),
                F.sum("revenue").alias("revenue"),
            ],
            partition=F.lit(0),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        payments_df = stream.where(all_not_null("rental_id", "amount")).select(
            "rental_id", "amount"
        )
        return payments_df.writeStream.foreachBatch(self._apply)

    def _apply(self, payments_df: DataFrame, batch_id: int) -> None:
        rental_totals_df = payments_df.groupBy("rental_id").agg(
            F.count("*").alias("payments"), F.sum("amount").alias("revenue")
        )
        rental_totals_df.persist()
        try:
            lookup_df = self._categories.read_around(rental_totals_df)
            can_broadcast = rental_totals_df.count() <= MAX_BROADCAST_RENTALS
            joined_df = lookup_df.join(
                F.broadcast(rental_totals_df) if can_broadcast else rental_totals_df,
                "rental_id",
            )
            self._totals.merge(explode_categories(joined_df), STREAM, batch_id)
        finally:
            rental_totals_df.unpersist()

    def read(self) -> DataFrame:
        """Return the running totals: ``category_name``, ``payments`` and ``revenue``."""
        return self._totals.read()
