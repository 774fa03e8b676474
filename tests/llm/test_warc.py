import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, when

from placeflow.llm import warc
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    normalize_rows,
)
from tests.support import collect_rows, values

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
# The last page contains fake WARC headers to catch readers that find record boundaries by scanning for headers.
TEXTS = [
    *["<p>same</p>"] * 30,
    *[generate_text(1, 900)] * 2,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
]
ROWS = [*enumerate(TEXTS, -3), *make_edge_case_rows()]


def pages(spark, rows=ROWS):
    url = when(col("page_id") % 2 == 0, "https://example.org/é\r\nWARC-Type: forged")
    return documents(spark, rows, ("page_id", "html")).withColumn("url", url)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least", [0, 20])
def test_round_trip_records_match_source_pages(spark, tmp_path, least):
    archives_df = warc.write_archives(
        warc.build_page_chunks(pages(spark), CAPTURED_AT, least, 1000),
        str(tmp_path),
        5000,
    )
    results = collect_by_id(
        warc.summarize_page_records(warc.read_chunks(archives_df, 4096)),
        ROWS,
        "page_id",
    )
    for page_id, html in normalize_rows(ROWS):
        payload = html.encode()
        original_id = max(
            other_id for other_id, text in normalize_rows(ROWS) if text == html
        )
        type_and_ref = (
            ["revisit", original_id]
            if original_id != page_id and len(payload) >= least
            else ["response", None]
        )
        url = (
            "about:blank"
            if page_id % 2
            else "https://example.org/é%0D%0AWARC-Type: forged"
        )
        assert list(results[page_id].values()) == [
            page_id,
            len(payload),
            sha1(payload),
            *type_and_ref,
            url,
        ]
    assert archives_df.count() == len(list(tmp_path.iterdir())) > 3


def test_chunks_reassemble_into_payloads_after_two_round_trips(spark, tmp_path):
    rows = [(1, generate_text(1, 5000)), (2, "")]
    archives_df = warc.write_archives(
        warc.build_page_chunks(pages(spark, rows), CAPTURED_AT, chunk_bytes=777),
        str(tmp_path / "a"),
    )
    warc.write_archives(warc.read_chunks(archives_df, 5000), str(tmp_path / "b"))
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path / "b")), 1000)
    chunks_df = chunks_df.withColumns(
        {"page": warc.header("page-id"), "stated": warc.header("WARC-Payload-Digest")}
    )
    payloads = {"1": b"", "2": b""}
    for chunk in collect_rows(chunks_df.orderBy("chunk_no")):
        payloads[chunk["page"]] = prefix = payloads[chunk["page"]] + chunk["data"]
        assert len(chunk["data"]) <= 1000 and (
            chunk["bytes_so_far"],
            chunk["digest_so_far"],
        ) == (len(prefix), sha1(prefix))
        assert chunk["is_last"] == (chunk["stated"] == f"sha1:{sha1(prefix)}")
    assert list(payloads.values()) == [text.encode() for _, text in rows]


def test_output_conforms_to_warc_spec(spark, tmp_path):
    warc.write_archives(
        warc.build_page_chunks(pages(spark, [(1, "héllo")]), CAPTURED_AT), str(tmp_path)
    )
    (archive_path,) = tmp_path.iterdir()
    warc_headers, http_headers, payload, remainder = gzip.decompress(
        archive_path.read_bytes()
    ).split(b"\r\n\r\n")
    assert warc_headers.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert warc_headers.endswith(
        b"Content-Length: %d" % (len(http_headers) + 4 + len(payload))
    )
    assert (payload.decode(), remainder) == ("héllo", b"")


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\ncontent-length: 5\r\n\r\nab\ncd\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    chunks_df = warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    assert values(chunks_df, "record_id", "data") == [("<urn:x>", b"ab\ncd")] * 2
    # Deliberately truncate the record mid-payload.
    (tmp_path / "cut.warc").write_bytes(record[:-7])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_chunks(warc.list_archives(spark, str(tmp_path))).collect()


def test_write_fails_on_missing_chunks(spark, tmp_path):
    chunks_df = warc.build_page_chunks(
        pages(spark, [(1, "abcdef")]), CAPTURED_AT, chunk_bytes=2
    )
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path))


def test_streams_oversized_record_with_bounded_memory():
    archive = io.BufferedReader(
        io.BytesIO(b"WARC/1.1\r\nContent-Length: 30000000\r\n\r\n" + bytes(30_000_000))
    )
    tracemalloc.start()
    bytes_read = sum(
        len(chunk["data"]) for chunk in warc._iter_archive_chunks(archive, 100_000)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 30_000_000 and peak_bytes < 1_000_000
