"""Split JSON arrays into elements. Unlike Spark's reader, this does not buffer the whole array.

An array of flat objects can be split on closing braces, so multiple tasks can read one file in
parallel. Files with nested objects or braces inside strings are read sequentially by one task.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.session import with_settings
from tallymill.sources.gate import READ_ERROR_CLASS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An element that is still incomplete beyond this length is treated as malformed.
MAX_ELEMENT_CHARACTERS = 64 << 20

FRAGMENT = "_fragment"

_TASK_PER_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "1t"}
_TASK_PER_FILE_CONF = {
    **_TASK_PER_SPLIT_CONF,
    "spark.sql.files.maxPartitionBytes": "1t",
}
_ROW_IDS_PER_TASK = 1 << 33
_COMPRESSED_FILE_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_DELIMITER = re.compile(r"\s*(\S?)\s*", re.ASCII)
_MALFORMED_JSON_MESSAGE = (
    f"{READ_ERROR_CLASS}: malformed JSON; the file is not one array."
)


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    """Yield text chunks from a file that Spark split on closing braces, restoring the braces."""
    bytes_left, separator = 0, ""
    for batch in batches:
        text = separator + "}".join(batch["value"].to_numpy(False))
        bytes_left = (bytes_left if separator else batch["file_size"][0].as_py()) - len(
            text.encode()
        )
        separator = "}"
        yield text
    # Spark drops a trailing brace and a leading three-byte byte order mark (BOM).
    yield "}" if bytes_left in (1, 4) else ""


def split_array(chunks: Iterable[str]) -> Iterator[list[str]]:
    """Parse a JSON array incrementally, yielding the raw elements completed by each chunk."""
    decode = json.JSONDecoder().raw_decode
    buffer = ""
    expected = "["
    for chunk in chunks:
        buffer, offset, elements = buffer + chunk, 0, []
        while (delimiter := _DELIMITER.match(buffer, offset))[1] == expected:
            try:
                _, offset = decode(buffer, delimiter.end())
            except json.JSONDecodeError:
                break
            elements.append(buffer[delimiter.end() : offset])
            expected = ","
        buffer = buffer[offset:]
        if len(buffer) > MAX_ELEMENT_CHARACTERS:
            raise ValueError(_MALFORMED_JSON_MESSAGE)
        yield elements
    if "".join(buffer.split()) != ("]" if expected == "," else "[]"):
        raise ValueError(_MALFORMED_JSON_MESSAGE)


def _text_size_bytes() -> Column:
    """Return the file size in bytes, or 0 for compressed files, whose text size is unknown."""
    is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    return (
        F.when(is_compressed, 0)
        .otherwise(F.col("_metadata.file_size"))
        .alias("file_size")
    )


def read_array_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Split files on closing braces, returning each candidate object's text as ``value``.

    ``FRAGMENT`` holds per-row metadata for ``are_valid_arrays``. The closing bracket's row has a
    null value. The result is bound to a cloned session configured for one task per input split.
    """
    text = F.col("value")
    prefix = F.regexp_substr(text, F.lit(r"\A\s*+[\[,]\s*+(?=\{)"))
    row_in_split = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK
    metadata = F.struct(
        F.col("_metadata.file_path"),
        _text_size_bytes(),
        (F.col("_metadata.file_block_start") + row_in_split).alias("place"),
        (F.octet_length(text) + prefix.isNotNull().cast("int")).alias("bytes"),
        text.rlike(r"\A\s*+\[").alias("opens"),
        text.rlike(r"\A\s*+(?:\[\s*+)?\]\s*+\z").alias("closes"),
    )
    element = F.concat(F.substr(text, F.length(prefix) + 1), F.lit("}"))
    fragments = with_settings(spark, _TASK_PER_SPLIT_CONF).read.text(path, lineSep="}")
    return fragments.select(element.alias("value"), metadata.alias(FRAGMENT))


def are_valid_arrays(fragments: DataFrame, is_object: Column) -> bool:
    """Return whether every file from ``read_array_fragments`` is one array of valid objects."""
    position = F.col("place")
    opens_array = F.col("opens")
    closes_array = F.col("closes")
    file_size = F.max("file_size")
    is_valid = (
        F.bool_and(F.col("is_object") | closes_array)
        & F.max(F.when(opens_array, position)).eqNullSafe(F.min(position))
        & F.min(F.when(closes_array, position)).eqNullSafe(F.max(position))
        # Spark drops a trailing brace and a leading three-byte byte order mark (BOM).
        & ((file_size == 0) | (file_size - F.sum("bytes")).isin(0, 3))
    )
    by_file = fragments.select(f"{FRAGMENT}.*", is_object.alias("is_object")).groupBy(
        "file_path"
    )
    return by_file.agg(is_valid.alias("is_whole")).where(~F.col("is_whole")).isEmpty()


def read_array_elements(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files of any size, returning each element's text as ``value``.

    The result is bound to a cloned session configured for one task per file.
    """

    def extract_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for elements in split_array(_iter_text_chunks(batches)):
            yield pa.record_batch({"value": pa.array(elements, pa.string())})

    fragments = with_settings(spark, _TASK_PER_FILE_CONF).read.text(path, lineSep="}")
    return fragments.select("value", _text_size_bytes()).mapInArrow(
        extract_elements, "value string"
    )
