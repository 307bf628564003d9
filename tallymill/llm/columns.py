"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import named
from tallymill.operators.joins import SAMPLED_PER_TASK, lookup_join
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import materialize

# ASCII whitespace, as literal characters and as the body of a regex character class.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate an expression referenced in an array lambda for every
    element, making the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_byte_blocks(data: Column, size: int) -> Column:
    """Split ``data`` into an array of ``size``-byte blocks. Empty input yields one empty block."""

    def split_blocks(binary: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(binary), F.lit(1)), F.lit(size)
        )
        return F.transform(starts, lambda start: F.substring(binary, start, size))

    return let(data.cast("binary"), split_blocks)


def document_key(*extra_columns: Column) -> Column:
    """Build a ``key`` struct of ``doc_id`` and a text hash that distinguishes rows sharing an id.

    The struct is never null, so rows with a null id still match in joins. It sorts by id.
    """
    content_hash = F.xxhash64(text_or_empty(), *extra_columns).alias("variant")
    return F.struct("doc_id", content_hash).alias("key")


def min_document_key() -> Column:
    """Aggregate: return the ``key`` with the smallest id, ordering null ids last."""
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(named, docs.columns)).alias("row")


def join_source_rows(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Join ``keyed_df`` to its source ``row`` in ``docs``, deduplicating ``docs`` by ``key``.

    Spark drops duplicates before the shuffle, and the join reuses that shuffle.
    """
    tiebreak = F.struct(*(named(name) for name in docs.columns if name != "text")).cast(
        "string"
    )
    # A materialized key has nullable fields. Casting in the join would add a second shuffle.
    key = document_key().cast(keyed_df.schema["key"].dataType).alias("key")
    return (
        docs.select(key, row_struct(docs), tiebreak.alias("others"))
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("key").orderBy("others"))
        )
        .where(F.col("repeat") == 1)
        .select("key", "row")
        .join(keyed_df, "key")
    )


def with_load_splits(
    rows: DataFrame, group: str, load: Column, unique: str
) -> DataFrame:
    """Salt each group into splits whose ``load`` sums to about 1.

    Adds ``shares``, the group's number of splits, and ``share``, the row's split index.
    """
    split_counts = rows.groupBy(group).agg(F.ceil(F.sum(load)).alias("shares"))
    oversized_groups = materialize(split_counts.where(F.col("shares") > 1), "shares")
    return (
        lookup_join(rows, oversized_groups, group, "left", unique)
        .fillna({"shares": 1})
        .withColumn("share", F.pmod(F.xxhash64(unique), F.col("shares")))
    )


def find_hot_keys(sample: DataFrame, column: str) -> DataFrame:
    """Find keys that would fill at least half a partition, based on a ``sample_fraction`` sample.

    The result is capped at two keys per shuffle partition, so it can be broadcast.
    """
    hot_keys = (
        sample.groupBy(column).count().where(F.col("count") >= SAMPLED_PER_TASK / 2)
    )
    max_keys = 2 * get_shuffle_partitions(sample.sparkSession)
    return hot_keys.orderBy(F.desc("count"), column).limit(max_keys).select(column)


def doc_id_ddl(docs: DataFrame) -> str:
    """Return the DDL definition of ``doc_id`` for use in an output schema."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
