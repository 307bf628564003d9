"""Cross-document line deduplication by sorting line hashes.

Only a hash, a document key and a position are shuffled for each line. The result is a run-length
encoded bitmap of the lines to keep in each document, so no text is shuffled until it is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.columns import (
    SPACES,
    find_hot_keys,
    document_key,
    let,
    text_or_empty,
)
from tallymill.operators.joins import sample_fraction, union_all
from tallymill.workspace import materialize

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH_BYTES = 16


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _explode_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Explode and hash lines of at least ``min_length``, always keeping a document's first line."""
    stripped = F.btrim("line", F.lit(SPACES))
    digest = F.unhex(F.sha2(F.translate(stripped, UPPER_CASE, UPPER_CASE.lower()), 256))
    line_hash = F.when(
        F.length(stripped) >= min_length, F.substring(digest, 1, HASH_BYTES)
    )
    return (
        docs.select(document_key(), _split_lines().alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select("key", "n_lines", F.posexplode_outer("lines").alias("position", "line"))
        .where((F.octet_length("line") >= min_length) | (F.col("position") == 0))
        .select("key", "n_lines", "position", line_hash.alias("hash"))
    )


def later_occurrences(
    lines: DataFrame, min_documents: int, keep_last: bool
) -> DataFrame:
    """Return occurrences after a hash's first document, if it is in at least ``min_documents``.

    The windows reuse the range partitioning and sort order, so Spark adds no shuffle for them.
    """
    doc_order = F.desc("key") if keep_last else F.asc("key")
    hash_window = Window.partitionBy("hash")
    return (
        lines.select("hash", "key", "position")
        .repartitionByRange("hash")
        .sortWithinPartitions("hash", doc_order, "position")
        .withColumn("document", F.dense_rank().over(hash_window.orderBy(doc_order)))
        .withColumn("documents", F.max("document").over(hash_window))
        .where((F.col("document") > 1) & (F.col("documents") >= min_documents))
        .select("key", "position")
    )


def _find_hot_line_duplicates(
    lines: DataFrame, min_documents: int, keep_last: bool
) -> DataFrame:
    """Find duplicates for a bounded set of hot hashes by partial aggregation instead of a sort."""
    owner_key = F.max("key") if keep_last else F.min("key")
    owners = (
        lines.groupBy("hash")
        .agg(owner_key.alias("owner"), F.count_distinct("key").alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    shared_lines = lines.join(F.broadcast(owners), "hash")
    return shared_lines.where(F.col("key") != F.col("owner")).select("key", "position")


def _kept_runs(dropped_positions: Column, n_lines: Column) -> Column:
    def build_runs(boundaries: Column) -> Column:
        def build_run_after(boundary: Column, index: Column) -> Column:
            length = F.get(boundaries, index + 1) - boundary - 1
            return F.struct((boundary + 1).alias("start"), length.alias("length"))

        return F.filter(
            F.transform(boundaries, build_run_after), lambda run: run["length"] > 0
        )

    return let(
        F.concat(F.array(F.lit(-1)), F.sort_array(dropped_positions), F.array(n_lines)),
        build_runs,
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_last: bool = False,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_runs`` per document.

    The ``keep_runs`` bitmap lists the ``start`` and ``length`` of each run of kept lines. Lines are
    compared after trimming whitespace and lower-casing A to Z. A line of at least ``min_length``
    code points that occurs in at least ``min_documents`` documents is kept only in the one with the
    smallest id, or the largest with ``keep_last``. That document keeps every occurrence.

    A null or empty text counts as one empty line, and texts may have any length. Null ids sort
    first. Rows with the same id and text count as one document; rows that share only an id are
    separate documents.
    """
    occurrences = materialize(_explode_line_occurrences(docs, min_length), "lines")
    lines = occurrences.where(F.col("hash").isNotNull())

    # Range partitioning cannot split a single hash, so hot hashes bypass the sort to avoid skew.
    sample = lines.sample(sample_fraction(docs.sparkSession, lines.count()), seed=0)
    hot_hashes = F.broadcast(materialize(find_hot_keys(sample, "hash"), "common_lines"))
    duplicates = union_all(
        find_duplicates(
            lines.join(hot_hashes, "hash", join_type), min_documents, keep_last
        )
        for find_duplicates, join_type in (
            (later_occurrences, "anti"),
            (_find_hot_line_duplicates, "semi"),
        )
    )

    line_counts = occurrences.where(F.col("position") == 0).select("key", "n_lines")
    return (
        duplicates.unionByName(line_counts, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.collect_set("position").alias("dropped"),
        )
        .select(
            "key",
            "key.doc_id",
            F.col("n_lines").cast("long"),
            F.size("dropped").cast("long").alias("n_dropped"),
            _kept_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` per row of ``docs``.

    If every line of a document is dropped, its text is the empty string.
    """

    def join_kept_lines(lines: Column) -> Column:
        runs = F.transform(
            "keep_runs", lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )
        return F.array_join(F.flatten(runs), "\n")

    # Use a shuffle hash join with the small bitmaps as the build side to avoid sorting the texts.
    joined = docs.select(document_key(), "text").join(
        bitmaps.hint("shuffle_hash"), "key"
    )
    return joined.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        let(_split_lines(), join_kept_lines).alias("text"),
    )
