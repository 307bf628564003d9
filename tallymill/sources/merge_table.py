"""A Parquet table with exactly-once upserts, for clusters without a format that supports MERGE.

A merge writes only the affected partitions to a new folder, then commits a small manifest listing
each partition's folders and the deliveries applied so far. Readers see the previous version until
the commit, so a merge can fail at any point and be safely retried.
"""

import json
import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources import filesystem
from tallymill.workspace import unique_name

logger = logging.getLogger(__name__)

HASH_PARTITIONS = 8
ROWS_PER_TASK = 500_000


def hash_partition_id(key: str, num_partitions: int = HASH_PARTITIONS) -> Column:
    """Return a hash partition ID, for tables whose keys have no natural ranges."""
    return F.pmod(F.xxhash64(key), num_partitions)


@dataclass
class _Manifest:
    version: int = 0
    # (folder, row count upper bound) pairs for each partition, oldest first.
    folders: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    # Last applied batch ID for each delivery.
    applied: dict[str, int] = field(default_factory=dict)
    # Partitions written by this version.
    changed: list[str] = field(default_factory=list)

    def paths(self) -> list[str]:
        """Return this version's manifest path and data folders, relative to the table root."""
        folders = (folder for folders in self.folders.values() for folder, _ in folders)
        return [f"manifests/{self.version:012d}.json", *folders]


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A keyed, single-writer table at ``path``.

    ``combine`` holds the aggregates, aliased to the non-key columns, that reduce rows with equal
    ``keys`` to one. They apply to both existing and incoming rows, so they must be associative,
    like sum and max. ``partition`` maps the keys to a bounded set of integers, such as a day or a
    hash bucket, and must not change once the table has data.

    Folders whose row count exceeds both ``rewrite_rows`` and twice the incoming count are not
    rewritten. New rows are stored alongside them and merged on read until enough accumulate for
    compaction. Merge cost therefore scales with the incoming data rather than the table size.

    Files written by this instance are deleted once none of the last ``keep_versions`` versions
    references them, so a long-running stream does not accumulate stale files. Files from previous
    runs are never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Sequence[Column]
    partition: Column
    rewrite_rows: int = 100_000
    keep_versions: int = 100
    # Maps each path created by this instance to the last version that referenced it.
    _made: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays valid while its version is retained."""
        manifest = self._manifest()
        return self._read(manifest, manifest.folders)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the keys in ``df`` map to."""
        return self._read(self._manifest(), self._rows_per_partition(df))

    def read_changed(self) -> DataFrame:
        """Read only the partitions written by the latest merge."""
        manifest = self._manifest()
        return self._read(manifest, manifest.changed)

    def last_batch(self, delivery_id: str) -> int:
        """Return the highest batch ID applied for ``delivery_id``, or -1 if there is none."""
        return self._manifest().applied.get(delivery_id, -1)

    def has_applied(self, delivery_id: str, batch_id: int = 0) -> bool:
        """Return whether this batch of the delivery has already been applied."""
        return batch_id <= self.last_batch(delivery_id)

    def merge(self, df: DataFrame, delivery_id: str, batch_id: int = 0) -> bool:
        """Upsert ``df``, or return ``False`` if this batch has already been applied.

        Streams pass their name as ``delivery_id`` and their increasing batch IDs as ``batch_id``.
        """
        manifest = self._manifest()
        if batch_id <= manifest.applied.get(delivery_id, -1):
            logger.info(
                "%s already holds batch %d of %s.", self.path, batch_id, delivery_id
            )
            return False

        manifest.version += 1
        manifest.applied[delivery_id] = batch_id
        changes = self._reduce(df).persist()
        try:
            self._write(changes, manifest)
        finally:
            changes.unpersist()
        manifest_path = manifest.paths()[0]
        filesystem.create_text(
            self.spark, f"{self.path}/{manifest_path}", json.dumps(asdict(manifest))
        )
        logger.info("Merged batch %d of %s into %s.", batch_id, delivery_id, self.path)
        self._made[manifest_path] = manifest.version
        self._expire(manifest)
        return True

    def folders_in_use(self) -> list[str]:
        """List the current snapshot's folders. A retention job may delete the rest of ``data``."""
        return [f"{self.path}/{folder}" for folder in self._manifest().paths()[1:]]

    def _expire(self, manifest: _Manifest) -> None:
        referenced_paths = {path.partition("/part=")[0] for path in manifest.paths()}
        for path, last_used_version in list(self._made.items()):
            if path in referenced_paths:
                self._made[path] = manifest.version
            elif last_used_version <= manifest.version - self.keep_versions:
                fs, hadoop_path = filesystem.get_fs_and_path(
                    self.spark, f"{self.path}/{path}"
                )
                fs.delete(hadoop_path, True)
                del self._made[path]

    def _write(self, changes: DataFrame, manifest: _Manifest) -> None:
        """Write the changes, compacting small folders into them, and update the manifest."""
        target = f"data/{unique_name(f'v{manifest.version}')}"
        to_compact = []
        partition_counts = self._rows_per_partition(changes)
        for part, row_count in partition_counts.items():
            folders = manifest.folders.setdefault(part, [])
            while folders and folders[-1][1] <= max(self.rewrite_rows, 2 * row_count):
                folder, existing_count = folders.pop()
                to_compact.append(folder)
                row_count += existing_count
            folders.append((f"{target}/part={part}", row_count))
        manifest.changed = list(partition_counts)
        if partition_counts:
            total_rows = sum(manifest.folders[part][-1][1] for part in partition_counts)
            num_tasks = math.ceil(total_rows / ROWS_PER_TASK)
            # Both inputs are already aggregated by key, so range partitioning balances the tasks.
            df = (
                self._scan(to_compact)
                .unionByName(changes)
                .withColumn("part", self.partition)
            )
            keys = ["part", *self.keys]
            merged = (
                df.repartitionByRange(num_tasks, *keys)
                .groupBy(*keys)
                .agg(*self.combine)
            )
            merged.to(df.schema).write.partitionBy("part").parquet(
                f"{self.path}/{target}"
            )
            self._made[target] = manifest.version

    def _manifest(self) -> _Manifest:
        latest_path = filesystem.find_last_glob_match(
            self.spark, f"{self.path}/manifests/*.json"
        )
        if latest_path is None:
            return _Manifest()
        return _Manifest(**json.loads(filesystem.read_text(self.spark, latest_path)))

    def _read(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        partition_folders = [manifest.folders.get(part, []) for part in partitions]
        df = self._scan(
            folder for folders in partition_folders for folder, _ in folders
        )
        return (
            self._reduce(df)
            if any(len(folders) > 1 for folders in partition_folders)
            else df
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _rows_per_partition(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.partition.cast("string")).count().collect())

    def _reduce(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(*self.combine)
            .to(StructType.fromDDL(self.schema))
        )
