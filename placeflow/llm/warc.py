"""Read and write web archives (WARC 1.1) as a table of chunks, so that no task needs a whole record in memory.

A chunk table has one row per `record_id` and zero-based `chunk_no`, with the record's WARC `headers`, its `http_head`,
up to `chunk_bytes` of payload `data`, and `is_last`. An empty payload is one empty chunk. Chunks read from an archive
also have the cumulative `bytes_so_far` and `digest_so_far`, which on the last chunk cover the whole payload.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    format_string,
    get,
    greatest,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from placeflow.llm.batches import Batches, map_batches, resolve_filesystem
from placeflow.llm.frames import broadcast_if_small
from placeflow.operators.reuse import materialize
from placeflow.operators.skew import salted_join
from placeflow.sources.files import Location

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
MAX_HEAD_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "headers": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "headers", "http_head", "data"]


def header(name: str, block: Column | str = "headers") -> Column:
    """Extract a field from a block of WARC or HTTP headers by case-insensitive name; null if absent."""
    return get(regexp_extract_all(block, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per (`page_id`, `url`, `html`) row.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the
    response record and the others become revisit records without a payload. A null html is treated as empty and a null
    url as about:blank; line breaks in a url are percent-encoded. Rows with a null id are dropped, duplicate rows are
    kept, and other columns are ignored. Payloads longer than `chunk_bytes` span several chunks; empty input yields none.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.filter(col("page_id").isNotNull()).select("page_id", "url", payload)
    records = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    records = records.withColumns(
        {
            "http_head": format_string(HTTP_HEAD, length("payload")).cast("binary"),
            "sha1": sha1("payload"),
            "payload": when(col("original").isNull(), col("payload")).otherwise(
                lit(b"")
            ),
        }
    )
    records = records.select(
        _record_id(col("page_id"), captured_at).alias("record_id"),
        _build_warc_headers(captured_at).alias("headers"),
        greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
        .cast("int")
        .alias("last_no"),
        "http_head",
        "payload",
    )
    chunks = records.withColumn("chunk_no", explode(sequence(lit(0), "last_no")))
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return chunks.withColumns(
        {"is_last": col("chunk_no") == col("last_no"), "data": data}
    ).select(_WRITE_COLUMNS)


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, level: int = 1
) -> DataFrame:
    """Write gzip archives with one member per record into a shared folder, and return their (`path`, `records`).

    A record's chunks must be contiguous and ordered within a partition, as produced by `build_page_chunks` and
    `read_chunks`. Each task attempt writes to unique file names, and the result lists only files from attempts that
    Spark accepted. If executors may have been lost, read the returned paths instead of listing the folder.
    """
    folder = Location(chunks.sparkSession, folder).absolute
    options = {"folder": folder, "archive_bytes": archive_bytes, "level": level}
    return materialize(
        map_batches(
            chunks.select(_WRITE_COLUMNS),
            _write,
            "path string, records bigint",
            **options,
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every .warc and .warc.gz file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives in `path` into a chunk table, about one archive per task. Corrupt archives raise an error."""
    paths = archives.select("path").repartition(max(1, archives.count()))
    schema = (
        "record_id string, chunk_no int, is_last boolean, headers string, http_head binary, data binary, "
        "bytes_so_far bigint, digest_so_far string"
    )
    return map_batches(paths, _read, schema, chunk_bytes=chunk_bytes)


def summarize_page_records(chunks: DataFrame) -> DataFrame:
    """Return (`page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`) for each record read.

    For responses, size and digest are computed from the bytes read. Revisits omit the payload, so the values declared
    in their headers are used.
    """
    is_revisit = header("WARC-Type") == "revisit"
    declared_bytes = header("Content-Length", col("http_head").cast("string")).cast(
        "bigint"
    )
    declared_digest = substring_index(header("WARC-Payload-Digest"), ":", -1)
    return chunks.filter("is_last").select(
        header("Page-ID").cast("bigint").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        header("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
        header("WARC-Target-URI").alias("url"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (`page_id`, `original`) for duplicate payloads. Uses SHA-256 because SHA-1 collisions can be crafted."""
    candidates = pages.filter(length("payload") >= min_bytes)
    digests = materialize(
        candidates.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("least")
    )
    matches = salted_join(
        digests, groups.filter("least < original"), ["digest"], salt_by="page_id"
    )
    return materialize(
        matches.filter("page_id < original")
        .groupBy("page_id")
        .agg(F.max("original").alias("original"))
    )


def _record_id(page_id: Column, captured_at: datetime) -> Column:
    """Build a deterministic, name-based UUID, so that a revisit can reference its response without a lookup."""
    md5_hex = md5(concat(lit(f"{captured_at.isoformat()}/"), page_id.cast("string")))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_warc_headers(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull()
    url = regexp_replace(
        regexp_replace(coalesce("url", lit("about:blank")), "\r", "%0D"), "\n", "%0A"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), captured_at),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original"), captured_at),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("http_head").cast("bigint") + length("payload"),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _write(batches: Batches, folder: str, archive_bytes: int, level: int) -> Batches:
    slices = (
        batch.slice(offset, 16)
        for batch in batches
        for offset in range(0, len(batch), 16)
    )
    chunks = (chunk for rows in slices for chunk in rows.to_pylist())
    for first_archive_chunk in chunks:
        fs, base_dir = resolve_filesystem(folder)
        fs.create_dir(base_dir)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        with fs.open_output_stream(
            f"{base_dir}/_{filename}", compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for first_chunk in chain([first_archive_chunk], chunks):
                _write_record(archive, first_chunk, chunks, level)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
        fs.move(f"{base_dir}/_{filename}", f"{base_dir}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _write_record(
    archive: pa.NativeFile,
    first_chunk: dict,
    remaining_chunks: Iterator[dict],
    level: int,
) -> None:
    compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
    archive.write(
        compressor.compress(first_chunk["headers"].encode() + first_chunk["http_head"])
    )
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        archive.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
    raise ValueError(
        f"the chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def _read(batches: Batches, chunk_bytes: int) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, file_path = resolve_filesystem(path)
        with fs.open_input_stream(file_path) as stream:
            buffer, buffered_bytes = [], 0
            for chunk in _iter_archive_chunks(
                io.BufferedReader(stream, 1 << 16), chunk_bytes
            ):
                buffer.append(chunk)
                buffered_bytes += len(chunk["headers"]) + len(chunk["data"])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)


def _iter_archive_chunks(
    archive: io.BufferedReader, chunk_bytes: int
) -> Iterator[dict]:
    while version := archive.readline(MAX_HEAD_BYTES):
        if version.isspace():
            continue
        headers = (version + _read_header_block(archive, MAX_HEAD_BYTES)).decode(
            errors="replace"
        )
        lines = (line.partition(":") for line in headers.split("\n"))
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"not the start of a WARC record: {headers[:80]!r}")
        content_length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header_block(archive, min(content_length, MAX_HEAD_BYTES))
            if is_http
            else b""
        )
        record = {
            "record_id": fields.get("warc-record-id"),
            "headers": headers,
            "http_head": http_head,
        }
        for chunk in _iter_payload_chunks(
            archive, content_length - len(http_head), chunk_bytes
        ):
            yield record | chunk


def _read_header_block(archive: io.BufferedReader, limit: int) -> bytes:
    """Read up to and including the first empty line, consuming at most `limit` bytes."""
    lines = []
    while line := archive.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _iter_payload_chunks(
    archive: io.BufferedReader, size: int, chunk_bytes: int
) -> Iterator[dict]:
    hasher = hashlib.sha1(usedforsecurity=False)
    offset = 0
    for i in count():
        read_size = min(chunk_bytes, size - offset)
        data = archive.read(read_size)
        if len(data) < read_size:
            raise ValueError("the archive ends inside a record")
        hasher.update(data)
        offset += read_size
        digest = base64.b32encode(hasher.digest()).decode()
        yield {
            "chunk_no": i,
            "is_last": offset == size,
            "data": data,
            "bytes_so_far": offset,
            "digest_so_far": digest,
        }
        if offset == size:
            return
