"""Read and write WARC archives as chunked DataFrames, so no record has to fit in task memory.

Each payload is split into rows of record id, chunk number and a bounded block of bytes. On read,
each row includes the payload's running length and SHA-256, so a record's last row describes the
full payload. Archives are streamed through Arrow filesystems: local, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.columns import split_byte_blocks
from tallymill.llm.warc_format import read_chunks, write_chunks
from tallymill.operators.joins import lookup_join
from tallymill.sources.filesystem import qualify_path
from tallymill.workspace import materialize

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 32 << 20
ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
MAX_PAGE_BYTES = 8 << 20

MANIFEST_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "data": pa.binary(),
    }
)


def _record_id(*columns: str) -> Column:
    """Build a name-based UUIDv8 that is deterministic across task retries and reruns."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one record per page. Revisits have ``refers_to`` set and an empty ``payload``."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    ).withColumn("record_id", _record_id("page_id", "url", "payload_digest"))
    original_id = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(original_id.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    return (
        lookup_join(
            records,
            materialize(originals, "originals"),
            "payload_digest",
            "left",
            "record_id",
        )
        .withColumn("refers_to", F.nullif("original", "record_id"))
        .withColumn(
            "payload", F.when(F.isnull("refers_to"), F.col("payload")).otherwise(b"")
        )
        .drop("original")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id (nulls last) is
    stored as a response and the rest as revisits. Null html becomes an empty payload, a null url
    becomes ``about:blank``, and other columns are ignored. Duplicate rows are all written, with the
    same record id and type. Empty input produces no archives.

    Returns the manifest of each archive's ``path``, ``records`` and ``bytes``, also saved in the
    ``manifest`` subdirectory. Spark commits it, so it never lists files from failed task attempts.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive in write_chunks(rows, output_dir, warc_date, archive_bytes):
            yield pa.RecordBatch.from_pylist([archive], MANIFEST_SCHEMA)

    exploded_chunks = F.posexplode(split_byte_blocks(F.col("payload"), chunk_bytes))
    chunks = (
        _plan_records(pages, min_revisit_bytes)
        .withColumn("chunks", F.ceil(F.length("payload") / chunk_bytes))
        .select("*", exploded_chunks.alias("chunk_number", "data"))
        .withColumn("is_last", F.col("chunk_number") + 1 >= F.col("chunks"))
        .drop("payload", "chunks")
    )
    chunks.mapInArrow(
        write_partition, from_arrow_schema(MANIFEST_SCHEMA)
    ).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest from a directory created by ``write_archives``."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{archive_dir}/manifest"
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each archive in a directory or glob, for archives without a manifest."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(pattern).select("path")


def read_archive_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives at ``path`` into ``CHUNK_SCHEMA`` rows. An empty payload yields one chunk.

    A corrupt archive fails the job with an error that includes its path and the record number.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        chunks = (chunk for path in paths for chunk in read_chunks(path, chunk_bytes))
        while rows := list(
            islice(chunks, max(1, BATCH_BYTES // max(chunk_bytes, CHUNK_BYTES)))
        ):
            yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    partitioned_paths = archives.select("path").repartitionByRange(
        max(1, archives.count()), "path"
    )
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def _is_revisit() -> Column:
    return F.col("record_type").eqNullSafe("revisit")


def _resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload`` from the record it refers to."""
    non_revisits = records.where(~_is_revisit())
    responses = non_revisits.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("payload").alias("payload")
    )
    revisits = records.where(_is_revisit()).drop("payload")
    return non_revisits.unionByName(
        lookup_join(revisits, responses, "refers_to", "left")
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with ``payload_bytes`` and ``payload_digest`` computed on read.

    Revisits inherit both from the original response, and ``refers_to`` holds its page id. All three
    are null if that response is missing from ``chunks``.
    """
    records = materialize(chunks.where("is_last").drop("data"), "records")
    payload = F.struct("page_id", "bytes_so_far", "digest_so_far")
    resolved = _resolve_revisit_payloads(records.withColumn("payload", payload))
    return resolved.select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(_is_revisit(), F.col("payload.page_id")).alias("refers_to"),
        "url",
        "record_id",
        "path",
        "record_number",
    )


def read_pages(chunks: DataFrame, max_bytes: int = MAX_PAGE_BYTES) -> DataFrame:
    """Reassemble records as ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``html``.

    Revisits get the original response's payload, or null if it is missing from ``chunks``. Payloads
    larger than ``max_bytes`` are not reassembled: their ``html`` is null and they must be read from
    the chunk rows. Invalid UTF-8 bytes become the Unicode replacement character.
    """
    metadata_cols = ("page_id", "url", "record_type")
    bounded_data = F.when(
        F.col("bytes_so_far") <= max_bytes, F.col("data").cast("string")
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk_number", bounded_data.alias("data")))
    )
    size = F.max("bytes_so_far")
    html = F.when(
        size <= max_bytes, F.make_valid_utf8(F.array_join(sorted_chunks["data"], ""))
    )
    payload = F.struct(size.alias("payload_bytes"), html.alias("html")).alias("payload")
    by_record = chunks.groupBy(
        "path", "record_number", "record_id", "refers_to", *metadata_cols
    )
    records = materialize(by_record.agg(payload), "pages")
    return _resolve_revisit_payloads(records).select(*metadata_cols, "payload.*")
