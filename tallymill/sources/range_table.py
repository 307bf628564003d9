"""A write-once table, range-partitioned on a numeric key so that lookups can prune partitions."""

import json
import math
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import filesystem
from tallymill.workspace import materialize, unique_name

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 20_000


class RangeTable:
    """A range-partitioned table at ``path``. ``build`` is called only if it does not exist yet.

    ``key`` must be non-null. Each range holds about ``range_rows`` rows, even if keys are sparse.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        build: Callable[[], DataFrame],
        range_rows: int = ROWS_PER_RANGE,
    ):
        self._spark = spark
        self._path = path
        self._key = key
        # The layout file is written last as a commit marker, so interrupted builds are ignored.
        layout_path = f"{path}/layout.json"
        if not filesystem.exists(spark, layout_path):
            filesystem.create_text(
                spark, layout_path, json.dumps(self._store(build(), range_rows))
            )
        self._layout = json.loads(filesystem.read_text(spark, layout_path))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the range partitions that the keys in ``df`` map to."""
        starts = self._layout["starts"]
        folder = f"{self._path}/{self._layout['folder']}"
        range_ids = self._with_range(df, starts).select("_range").distinct()
        paths = (
            [f"{folder}/_range={index}" for (index,) in range_ids.collect()]
            if starts
            else []
        )
        return self._spark.read.schema(self._layout["schema"]).parquet(*paths)

    def _store(self, df: DataFrame, range_rows: int) -> dict:
        df = materialize(df, "ranged")
        folder = unique_name("rows")
        num_ranges = min(MAX_RANGES, max(1, math.ceil(df.count() / range_rows)))
        probabilities = [index / num_ranges for index in range(num_ranges)]
        starts = sorted(
            set(df.approxQuantile(self._key, probabilities, 0.1 / num_ranges))
        )
        bucketed = self._with_range(df, starts).repartition("_range")
        writer = bucketed.sortWithinPartitions("_range", self._key).write.partitionBy(
            "_range"
        )
        writer.parquet(f"{self._path}/{folder}")
        return {"folder": folder, "starts": starts, "schema": df.schema.toDDL()}

    def _with_range(self, df: DataFrame, starts: list[float]) -> DataFrame:
        """Add the ``_range`` partition column.

        Each start is a stored key and the first range has no lower bound, so no range is empty.
        """
        if len(starts) < 2:
            return df.withColumn("_range", F.lit(0))
        splits = [-math.inf, *starts[1:], math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol=self._key, outputCol="_range"
        ).transform(df)
        return bucketed.withColumn("_range", F.col("_range").cast("int"))
