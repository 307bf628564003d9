"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has a preference list over the slots of a prime-sized lookup table. The table is filled
round-robin, with each shard taking its next preferred free slot, and rows map to slots by key hash.
Preferences depend only on the shard name, so adding or removing shards reassigns few other rows.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions import named
from tallymill.llm.columns import row_struct

SLOTS = 65_537

# Limits the size of the broadcast lookup table.
MAX_SLOTS = 1 << 22


def shard_names(num_shards: int) -> list[str]:
    """Return sequential shard names. Increasing ``num_shards`` keeps the existing names."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. ``slots`` is prime, so any stride visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16], "big") % slots
    stride = int.from_bytes(digest[16:], "big") % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def build_lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """Build the slot-to-shard lookup table. Slot counts per shard differ by at most one.

    The order of ``shards`` does not matter. Use at least 100 slots per shard, and keep ``slots``
    fixed for as long as assignments need to stay stable.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}.")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(
            "Shards must be distinct, at least one, and no more than the slots."
        )
    preferences = [
        (shard, _iter_slot_preferences(shard, slots)) for shard in sorted(shards)
    ]
    table = [None] * slots
    for i in range(slots):
        shard, preferred_slots = preferences[i % len(preferences)]
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = SLOTS,
) -> DataFrame:
    """Add or replace the ``shard`` column without a shuffle.

    Only ``keys`` are hashed, so text may be null, empty or of any length. Rows with equal keys,
    including nulls, go to the same shard. Duplicate rows are preserved.
    """
    table = pa.table({"slot": range(slots), "shard": build_lookup_table(shards, slots)})
    slot = F.pmod(F.xxhash64(*map(named, keys)), slots).alias("slot")
    return (
        docs.select(slot, row_struct(docs.drop("shard")))
        .join(F.broadcast(docs.sparkSession.createDataFrame(table)), "slot")
        .select("row.*", "shard")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: Sequence[str],
    keys: Sequence[str] = ("doc_id",),
    slots: int = SLOTS,
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by shard, and read them back.

    Spark splits large or skewed shards across multiple tasks and files.
    """
    sharded = assign_shards(docs, shards, keys, slots)
    sharded.hint("rebalance", "shard").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)
