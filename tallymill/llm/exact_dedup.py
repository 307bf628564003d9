"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and a sort assigns equal blocks the same integer ID (the
``name`` column). Adjacent IDs are then paired and assigned new IDs, level by level, until each text
has a single ID. IDs come from comparing contents, so different texts never collide. The text is
shuffled once, as blocks; each later level shuffles at most two thirds as many rows as the last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.columns import (
    SPACE_CLASS,
    split_byte_blocks,
    find_hot_keys,
    document_key,
    join_source_rows,
    min_document_key,
    text_or_empty,
)
from tallymill.operators.joins import lookup_join, sample_fraction, union_all
from tallymill.workspace import materialize

BLOCK_BYTES = 1024

# An ID holds the sort bucket in its high bits and the rank within that bucket in its low 32 bits.
SORT_BUCKETS = 1 << 30

SummaryFunction = Callable[[Column], Column]


def normalised_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as empty."""
    # Skip single spaces to avoid a replacement for nearly every word.
    return F.regexp_replace(
        text_or_empty(), f"[{SPACE_CLASS}](?:[{SPACE_CLASS}]+|(?<! ))", " "
    )


def _assign_value_ids(df: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``value`` with an ID (``name``) that is unique to that distinct value.

    The hash only selects the bucket in which a value is sorted. Hot keys found in the sample would
    skew their buckets, so they are ranked separately and get negative IDs via a broadcast join.
    """
    hot_keys = (
        find_hot_keys(sample, "value")
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .select(F.posexplode("values").alias("rank", "value"))
    )
    is_rare = F.col("rank").isNull()
    bucket_hash = F.when(is_rare, F.xxhash64("value")).otherwise(
        F.xxhash64("key", "position")
    )
    bucketed = df.join(F.broadcast(hot_keys), "value", "left").withColumns(
        {
            "run": F.pmod(bucket_hash, SORT_BUCKETS),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    rank_in_bucket = F.dense_rank().over(Window.partitionBy("run").orderBy("value"))
    value_id = F.coalesce(-1 - F.col("rank"), F.shiftleft("run", 32) + rank_in_bucket)
    return bucketed.select(*df.drop("value").columns, value_id.alias("name"))


def _split_into_blocks(
    docs: DataFrame, block_bytes: int, summary: SummaryFunction
) -> DataFrame:
    """Return one row per block with its ``value``, ``position`` and the block count (``width``).

    Only the first block of each text carries the ``summary``.
    """
    text = F.col("text")
    return (
        docs.select(document_key(), normalised_text().alias("text"))
        .withColumns(
            {"summary": summary(text), "blocks": split_byte_blocks(text, block_bytes)}
        )
        .withColumn("width", F.size("blocks"))
        # With a plain explode, Spark adds an empty-array filter that would split each text twice.
        .select(
            "key",
            "summary",
            "width",
            F.posexplode_outer("blocks").alias("position", "value"),
        )
        .withColumn("summary", F.when(F.col("position") == 0, F.col("summary")))
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one ``value``, padding an odd last ID with null."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    return ids.groupBy("key", F.shiftright("position", 1).alias("position")).agg(
        F.shiftright(F.max("width") + 1, 1).alias("width"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def identities(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    summary: SummaryFunction = F.octet_length,
) -> DataFrame:
    """Return the text ``identity``, ``summary`` and row count (``repeats``) per document ``key``.

    An identity consists of the text's final ID and the level at which it was assigned. Identities
    are only comparable within a single call.
    """
    spark = docs.sparkSession
    sample = docs.sample(sample_fraction(spark, docs.count()), seed=0)
    blocks, sampled_blocks = (
        _split_into_blocks(df, block_bytes, summary) for df in (docs, sample)
    )
    levels = [materialize(_assign_value_ids(blocks, sampled_blocks), "names")]

    first_blocks = levels[0].where(F.col("position") == 0)
    multi_block_texts = first_blocks.where(F.col("width") > 1)
    counts_by_depth = dict(
        multi_block_texts.groupBy(F.length(F.bin(F.col("width") - 1))).count().collect()
    )
    for level in range(1, max(counts_by_depth, default=0) + 1):
        num_texts = sum(
            count for depth, count in counts_by_depth.items() if depth >= level
        )
        unfinished = levels[-1].where(F.col("width") > 1)
        is_sampled = F.pmod(
            F.xxhash64("key"), SORT_BUCKETS
        ) < SORT_BUCKETS * sample_fraction(spark, num_texts)
        ids = _assign_value_ids(
            _pair_adjacent_ids(unfinished),
            _pair_adjacent_ids(unfinished.where(is_sampled)),
        )
        levels.append(materialize(ids, "names"))

    final_ids = union_all(
        ids.where(F.col("width") == 1).select(
            "key", F.lit(level).alias("level"), "name"
        )
        for level, ids in enumerate(levels)
    )
    summaries = first_blocks.select("key", "summary", F.lit(1).alias("repeats"))
    by_document = final_ids.unionByName(summaries, allowMissingColumns=True).groupBy(
        "key"
    )
    return by_document.agg(
        F.struct(F.max("level").alias("level"), F.max("name").alias("name")).alias(
            "identity"
        ),
        F.max("summary").alias("summary"),
        F.sum("repeats").alias("repeats"),
    )


def find_duplicate_groups(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    summary: SummaryFunction = F.octet_length,
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``summary`` per document.
    The summary is any small caller-defined value computed from the normalised text in the same scan.

    Texts of any length are duplicates if their ``normalised_text`` matches, so null and empty texts
    form one group. The smallest ID in each group is kept, with nulls last. Rows with the same ID
    and text produce one output row but all count towards ``group_size``. Rows that share only an ID
    are separate documents. Exactly one document per group is ``kept``, even when IDs tie.
    """
    doc_identities = materialize(identities(docs, block_bytes, summary), "identities")
    groups = doc_identities.groupBy("identity").agg(
        min_document_key().alias("keeper"), F.sum("repeats").alias("group_size")
    )
    return lookup_join(doc_identities, groups, "identity", unique="key").select(
        "key",
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "summary",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per group from ``find_duplicate_groups``."""
    kept_keys = find_duplicate_groups(docs, block_bytes).where("kept").select("key")
    return join_source_rows(docs, kept_keys).select("row.*")
