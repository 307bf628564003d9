"""Read and write RFC 4180 CSV: quotes are doubled; backslashes and surrounding spaces are literal.

A record with too few or too many fields fails the read. In files with Windows line endings, Spark
normalizes CRLF to LF inside quoted fields.
"""

import re
from collections.abc import Iterable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions import named
from tallymill.sources.gate import SourceError

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "timeZone": "UTC",
    "mode": "FAILFAST",
    # With column pruning enabled, the parser does not validate the field count.
    "columnPruning": False,
}

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    # Downstream steps wait for the _SUCCESS marker, which some clusters disable.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Match the opening quote first so that the lookbehind is only evaluated at quotes.
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"(?![^,])'


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read CSV files with a header row, failing if the header does not match ``schema``.

    Without a schema, types are inferred at the cost of an extra scan. Multiline fields are
    supported, so each file is read by a single task. If the data has none, pass
    ``multiLine=False`` to let Spark split large files.
    """
    reader = spark.read.options(
        **{**READ_OPTIONS, "enforceSchema": schema is None, **options}
    )
    records = reader.csv(path, schema=schema, inferSchema=schema is None)
    # The parser silently drops malformed records that fail a pushed-down filter. Spark treats this
    # always-true filter as nondeterministic, which blocks predicate pushdown.
    return records.where(F.spark_partition_id() >= 0)


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read CSV files, skipping the header and applying ``schema`` by column position."""
    return read_csv(spark, path, schema, enforceSchema=True, **options)


def read_header(spark: SparkSession, path: str, **options) -> list[str]:
    """Return the first file's column names; raise ``SourceError`` if it is not readable text."""
    try:
        columns = spark.read.options(**{**READ_OPTIONS, **options}).csv(path).columns
    except Py4JJavaError as error:
        raise SourceError(
            f"Source {path} cannot be read as far as its header."
        ) from error
    if re.search(r"[\x00-\x08\x0e-\x1f]", "".join(columns)):
        raise SourceError(f"Source {path} cannot be read: its header is not text.")
    return columns


def read_csv_as_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read every column in the header as a string."""
    header = read_header(spark, path, **options)
    # Spark gives unnamed columns positional names (_c0, ...), which would fail header validation.
    has_unnamed = any(name == f"_c{position}" for position, name in enumerate(header))
    return read_csv(
        spark, path, string_schema(header), enforceSchema=has_unnamed, **options
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def may_have_unclosed_quote(columns: Sequence[str]) -> Column:
    """Flag rows whose last field may contain subsequent records.

    An unclosed quote in that field consumes the rest of the file without changing the field count.
    """
    last_field = named(columns[-1])
    return last_field.contains("\n") & (
        _count_occurrences(last_field, ",") >= len(columns) - 1
    )


def require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise ``SourceError`` if a file has an odd number of quotes. Requires a full scan."""
    lines = spark.read.text(path).select("_metadata.file_path", "value")
    quote_counts = lines.groupBy("file_path").agg(
        F.sum(_count_occurrences(F.col("value"), '"')).alias("n")
    )
    if unclosed := quote_counts.where(F.col("n") % 2 == 1).first():
        raise SourceError(
            f"Source {unclosed.file_path} cannot be read: a quote is never closed."
        )


def csv_line_error(line: Column, num_fields: int) -> Column:
    """Return a line's error code, or null if it is a valid record with ``num_fields`` fields."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "")
    diff_sign = F.signum(_count_occurrences(unquoted, ",") + 1 - num_fields).cast("int")
    field_count_error = F.get(
        F.lit(["too_few_fields", None, "too_many_fields"]), diff_sign + 1
    )
    # Spark evaluates subexpressions repeated in the first condition once; the branches reuse them.
    has_unclosed_quote = unquoted.startswith('"') | unquoted.contains(',"')
    return F.when(has_unclosed_quote, "open_quote").otherwise(field_count_error)


def write_csv(
    df: DataFrame, output_dir: str, mode: str = "overwrite", **options
) -> None:
    """Write CSV with a header. All but empty strings round-trip through this module's readers."""
    df.write.mode(mode).options(**{**WRITE_OPTIONS, **options}).csv(output_dir)
