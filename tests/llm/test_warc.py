"""Tests for chunked WARC reading and writing, using synthetic pages and simulated corruption."""

import gzip
import tracemalloc
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallymill.llm import warc
from tallymill.llm.warc_format import ArchiveError, read_chunks
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, rows, values


def make_pages_df(spark, records):
    """Build a DataFrame from tuples of ``page_id``, ``html`` and an optional ``url``."""
    column_mapping = {"doc_id": "page_id", "text": "html", "lang": "url"}
    return documents(spark, records).withColumnsRenamed(column_mapping)


def record(payload: bytes, *fields: str) -> bytes:
    header = [
        "WARC/1.0",
        "warc-type: resource",
        f"Content-Length: {len(payload)}",
        *fields,
    ]
    return "\r\n".join([*header, "", ""]).encode() + payload + b"\r\n\r\n"


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2000,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(0, 100_000),
    ]
    output_dir = f"{tmp_path}/with space and 100%"
    archives_df = warc.write_archives(
        make_pages_df(spark, enumerate(texts)), output_dir, chunk_bytes=777
    )
    chunks_df = warc.read_archive_chunks(archives_df, chunk_bytes=1000).orderBy(
        "page_id", "chunk_number"
    )
    payloads = [b"" for _ in texts]
    for chunk in chunks_df.collect():
        payload_prefix = payloads[chunk.page_id] = payloads[chunk.page_id] + chunk.data
        assert len(chunk.data) <= 1000
        assert chunk.bytes_so_far == len(payload_prefix)
        assert chunk.digest_so_far == sha256(payload_prefix).hexdigest()
        assert chunk.is_last == (
            payload_prefix == (texts[chunk.page_id] or "").encode()
        )
    assert payloads == [(text or "").encode() for text in texts]


def test_deduplicates_payloads_as_revisit_records_of_lowest_id(
    spark, tmp_path, like_a_cluster
):
    large_html, small_html = "é" * 50, "x" * 99
    records = [
        (None, large_html),
        (3, large_html),
        (2, large_html),
        (2, large_html),
        (4, small_html),
        (5, small_html),
    ]
    chunks_df = warc.read_archive_chunks(
        warc.write_archives(make_pages_df(spark, records), f"{tmp_path}/out")
    )
    assert_rows(
        warc.build_record_index(chunks_df)[
            "page_id", "payload_bytes", "record_type", "refers_to"
        ],
        [(None, 100, "revisit", 2), (3, 100, "revisit", 2)]
        + [
            (n, size, "response", None)
            for n, size in ((2, 100), (2, 100), (4, 99), (5, 99))
        ],
    )
    assert values(chunks_df.agg(F.sum(F.length("data")))) == [398]


def test_reassembles_pages_unless_oversized(spark, tmp_path, like_a_cluster):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "é" * 150),
        (None, "é" * 150),
        (50, "é" * 150),
    ]
    archives_df = warc.write_archives(
        make_pages_df(spark, [*records, (60, "x" * 301)]), f"{tmp_path}/out"
    )
    pages_df = warc.read_pages(
        warc.read_archive_chunks(archives_df, chunk_bytes=7), max_bytes=300
    )
    expected = [(n, len((html or "").encode()), html or "") for n, html in records]
    assert_rows(
        pages_df["page_id", "payload_bytes", "html"], [*expected, (60, 301, None)]
    )


def test_writes_one_gzip_member_per_record_and_escapes_urls(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "one", "http://a.example/\r\nWARC-Type: x é"), (2, "two", None)]
    )
    warc.write_archives(pages_df.coalesce(1), f"{tmp_path}/out")
    [path] = tmp_path.glob("out/*.warc.gz")
    decompressor = zlib.decompressobj(31)
    first_record = decompressor.decompress(path.read_bytes())
    assert first_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert first_record.endswith(b"\r\n\r\none\r\n\r\n")
    assert b"URI: http://a.example/%0D%0AWARC-Type:%20x%20%C3%A9\r\n" in first_record
    assert b"URI: about:blank\r\n" in gzip.decompress(decompressor.unused_data)


def test_rolls_over_full_archives_and_ignores_uncommitted_files(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, generate_text(n, 100)) for n in range(6)]
    ).coalesce(1)
    warc.write_archives(
        pages_df, f"{tmp_path}/out", chunk_bytes=100, archive_bytes=1000
    )
    (tmp_path / "out" / "abandoned.warc.gz").write_bytes(b"half")
    archives_df = warc.read_manifest(spark, f"{tmp_path}/out")
    assert values(archives_df.select("records")) == [2, 2, 2]
    assert sorted(
        values(warc.read_archive_chunks(archives_df).select("page_id"))
    ) == list(range(6))


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(record(b"a") + record(b""))
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(record(b"b") + record(b"\xff"))
    )
    chunks_df = warc.read_archive_chunks(warc.list_archives(spark, str(tmp_path)))
    actual = sorted(rows(chunks_df["data", "record_number"]))
    assert actual == [(b"", 1), (b"a", 0), (b"b", 0), (b"\xff", 1)]


def test_streams_oversized_record_with_bounded_memory(tmp_path):
    path, size = tmp_path / "large.warc.gz", 64 << 20
    path.write_bytes(gzip.compress(record(bytes(size)), compresslevel=1))
    tracemalloc.start()
    try:
        bytes_read = sum(
            len(chunk["data"]) for chunk in read_chunks(str(path), warc.CHUNK_BYTES)
        )
        _, peak_memory = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert bytes_read == size and peak_memory < size / 16


@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(record(b"payload")[:-8]),
        gzip.compress(record(b"payload").replace(b"Length: 7", b"Length: 6")),
        gzip.compress(record(b"payload").replace(b"Length: 7", b"Length: many")),
        gzip.compress(record(b"payload", f"WARC-Payload-Digest: sha256:{'0' * 64}")),
        gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n"),
        gzip.compress(b"<html>\r\n"),
        gzip.compress(record(b"payload"))[:-12],
    ],
    ids=[
        "cut",
        "too short",
        "no length",
        "digest",
        "open header",
        "no record",
        "cut gzip",
    ],
)
def test_corrupt_archive_error_includes_path_and_record_number(tmp_path, damaged):
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(damaged)
    with pytest.raises(ArchiveError, match="damaged.warc.gz, record 0"):
        list(read_chunks(str(path), 4))
