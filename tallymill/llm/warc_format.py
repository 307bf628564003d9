"""Streaming WARC 1.1 reader and writer that process one chunk at a time within a task."""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
MAX_HEADER_BYTES = 16 << 20
GZIP_FORMAT = 31


class ArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark-style path to an Arrow filesystem and a path within it."""
    uri = quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    return fs.FileSystem.from_uri(path if path.startswith("/") else uri)


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _build_record_headers(row: dict, warc_date: str) -> bytes:
    """Build a record's WARC and HTTP headers from its first chunk row."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["payload_bytes"],
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    is_revisit = row["refers_to"] is not None
    warc_fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": row["refers_to"],
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else row["payload_bytes"]),
    }
    return _encode_header("WARC/1.1", warc_fields) + http_header


def write_chunks(
    rows: Iterator[dict], output_dir: str, warc_date: str, max_bytes: int
) -> Iterator[dict]:
    """Write ordered chunk rows to new archives, yielding a manifest entry for each archive.

    Each record is a separate gzip member. Archives roll over after the record that reaches
    ``max_bytes``.
    """
    for first_row in rows:
        path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        with filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        ) as stream:
            record_count = 0
            for row in chain([first_row], rows):
                if row["chunk_number"] == 0:
                    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_FORMAT)
                    stream.write(
                        compressor.compress(_build_record_headers(row, warc_date))
                    )
                stream.write(compressor.compress(row["data"]))
                if row["is_last"]:
                    stream.write(compressor.compress(RECORD_END) + compressor.flush())
                    record_count += 1
                    if stream.tell() >= max_bytes:
                        break
            size = stream.tell()
        yield {"path": path, "records": record_count, "bytes": size}


def _read_fields(stream: BinaryIO, limit: int) -> tuple[dict[str, str], int]:
    """Parse header fields up to the first blank line, reading at most ``limit`` bytes.

    Returns the fields keyed by lowercase name and the number of bytes read.
    """
    fields, bytes_read = {}, 0
    while line := stream.readline(min(limit, MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if not line.strip():
            return fields, bytes_read
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    if bytes_read < limit:
        raise ArchiveError("a header does not end")
    return fields, bytes_read


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields, _ = _read_fields(stream, MAX_HEADER_BYTES + 1)
    if not fields.get("content-length", "").isdecimal():
        raise ArchiveError("a record has no length")
    size = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        size -= _read_fields(stream, size)[1]
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to": fields.get("warc-refers-to"),
    }

    digest = hashlib.sha256()
    for index, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ArchiveError("a payload is cut short")
        digest.update(data)
        progress = {"bytes_so_far": end, "digest_so_far": digest.hexdigest()}
        yield {
            **record,
            **progress,
            "chunk_number": index,
            "is_last": end == size,
            "data": data,
        }

    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ArchiveError("a record does not end where its length says")
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    is_verifiable = algorithm == "sha256" and len(expected) == 2 * digest.digest_size
    if (
        is_verifiable
        and record["record_type"] != "revisit"
        and expected != digest.hexdigest()
    ):
        raise ArchiveError("a payload does not match its digest")


def read_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per payload chunk in a ``.warc`` or ``.warc.gz`` file."""
    filesystem, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path), 1 << 20) as stream:
        for record_number in count():
            try:
                version = stream.readline(MAX_HEADER_BYTES)
                if not version:
                    return
                if not version.startswith(b"WARC/"):
                    raise ArchiveError("this is not a WARC record")
                for chunk in _read_record(stream, chunk_bytes):
                    yield {"path": path, "record_number": record_number, **chunk}
            except (ArchiveError, OSError) as error:
                raise ArchiveError(
                    f"{path}, record {record_number}: {error}"
                ) from error
