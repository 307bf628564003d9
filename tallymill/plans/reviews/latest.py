"""A table holding the latest version of each review, maintained by batch upserts."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.predicates import is_true
from tallymill.functions.text import empty_to_null, has_text
from tallymill.functions.times import parse_timestamp
from tallymill.sources.merge_table import HASH_PARTITIONS, MergeTable, hash_partition_id

# Keep the latest timestamp, breaking ties by greatest content, then score. Nulls rank lowest.
DEDUP_ORDER_COLUMNS = ("posted_at", "content", "score")


class LatestReviews:
    """Deduplicated reviews in ``folder``. The result is independent of input batching and order.

    ``partitions`` cannot change after the table is created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partitions: int = HASH_PARTITIONS
    ):
        latest_version = F.max(F.struct(*DEDUP_ORDER_COLUMNS))
        self.set_aside_folder = f"{folder}/without_id"
        self._table = MergeTable(
            spark,
            f"{folder}/latest",
            "review_id string, posted_at timestamp, content string, score string",
            keys=["review_id"],
            combine=[latest_version[name].alias(name) for name in DEDUP_ORDER_COLUMNS],
            partition=hash_partition_id("review_id", partitions),
        )

    def merge(self, raw_reviews: DataFrame, batch_id: str) -> None:
        """Upsert a batch unless it was already applied. Quarantine rows without an ID."""
        if self._table.has_applied(batch_id):
            return
        has_id = is_true(has_text("review_id"))
        quarantine_path = f"{self.set_aside_folder}/delivery={quote(batch_id, safe='')}"
        raw_reviews.where(~has_id).write.mode("overwrite").parquet(quarantine_path)
        updates = raw_reviews.where(has_id).select(
            "review_id",
            parse_timestamp("posted_at").alias("posted_at"),
            empty_to_null("content").alias("content"),
            empty_to_null("score").alias("score"),
        )
        self._table.merge(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each review, uncleaned."""
        return self._table.read()
