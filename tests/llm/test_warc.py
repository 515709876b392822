"""Test WARC round trips through the chunk table, format compliance and corruption detection."""

import gzip
import hashlib
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from holdshort.llm import queries
from holdshort.llm.warc import (
    archive_pages,
    read_chunks,
    resolve_revisits,
    write_chunks,
)
from tests.llm.samples import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKS_SCHEMA = """record_id string, chunk_no long, data binary, fields map<string, string>, http_head binary,
    payload_bytes long, sha1 string"""


def sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()


def test_edge_case_pages_round_trip_with_running_digests(spark, tmp_path):
    # The second page and its URL are synthetic values that mimic record boundaries.
    texts = [
        None,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "é" * 512,
        generate_text(0, 50_000),
    ]
    urls = [
        None,
        "http://a.example.com/\r\nWARC-Type: revisit",
        "http://a.example.com/é",
        "",
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(list(zip(range(4), urls, texts)), PAGES_SCHEMA),
        "payload",
        "sha1",
        "fields",
    )
    output_dir = str(tmp_path / "new archives")
    assert archive_pages(pages, output_dir, chunk_bytes=1001) == 4
    payloads = defaultdict(bytes)
    for chunk in sorted(
        read_chunks(spark, output_dir, chunk_bytes=512).collect(),
        key=lambda chunk: chunk.chunk_no,
    ):
        page_id = int(chunk.fields["page-id"])
        payloads[page_id] += chunk.data
        assert len(chunk.data) <= 512 and chunk.fields["warc-type"] == "response"
        assert (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(payloads[page_id]),
            sha1(payloads[page_id]),
        )
        assert chunk.is_last == (payloads[page_id] == (texts[page_id] or "").encode())
    assert payloads == {
        page_id: (text or "").encode() for page_id, text in enumerate(texts)
    }
    with pytest.raises(FileExistsError):
        archive_pages(pages, output_dir)


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_payload = "é" * 500
    small_payload = "x" * 999
    rows = [
        (1, large_payload),
        (1, large_payload),
        (9, large_payload),
        (9, large_payload),
        (None, large_payload),
        (2, small_payload),
        (3, small_payload),
        (4, None),
    ]
    pages = spark.createDataFrame(
        [(page_id, "http://a.example.com/", text) for page_id, text in rows],
        PAGES_SCHEMA,
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    refers_to = [9, 9, None, None, 9, None, None, None]
    assert Counter(queries.archived_pages(spark, str(tmp_path)).collect()) == Counter(
        (
            page_id,
            len(data),
            sha1(data),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, text), original_id in zip(rows, refers_to)
        for data in [(text or "").encode()]
    )


def test_serialized_record_matches_warc_spec(spark, tmp_path):
    pages = spark.createDataFrame([(7, "http://a.example.com/", "hi")], PAGES_SCHEMA)
    archive_pages(pages, str(tmp_path), datetime(2025, 3, 1, tzinfo=UTC))
    [archive] = tmp_path.glob("*.warc.gz")
    version, record_id, rest = (
        gzip.decompress(archive.read_bytes()).decode().split("\r\n", 2)
    )
    assert version == "WARC/1.1" and record_id.startswith("WARC-Record-ID: <urn:uuid:")
    assert rest == (
        "WARC-Type: response\r\nWARC-Date: 2025-03-01T00:00:00Z\r\nWARC-Target-URI: http://a.example.com/\r\n"
        "Page-ID: 7\r\nContent-Type: application/http; msgtype=response\r\n"
        "WARC-Payload-Digest: sha1:YIVV7ELYGQTASQUNN5I3FRNPJQF542SC\r\nContent-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )


def test_reassembles_out_of_order_chunks_and_fails_on_missing_chunk(spark, tmp_path):
    parts = [random.Random(seed).randbytes(1000) for seed in range(40)]
    payload = b"".join(parts)
    header = ({"WARC-Type": "resource"}, None, len(payload), sha1(payload))
    rows = [("<urn:x>", chunk_no, part, *header) for chunk_no, part in enumerate(parts)]
    chunks = spark.createDataFrame(rows[::-1], CHUNKS_SCHEMA)
    write_chunks(chunks, str(tmp_path / "whole"))
    [record] = resolve_revisits(read_chunks(spark, str(tmp_path / "whole"))).collect()
    assert (record.payload_bytes, record.payload_digest) == (
        len(payload),
        sha1(payload),
    )
    with pytest.raises(PythonException, match="lacks chunk 3"):
        write_chunks(chunks.filter("chunk_no != 3"), str(tmp_path / "holed"))


@pytest.mark.parametrize(
    ("block", "complaint"),
    [(b"hel", "ends inside"), (b"jello\r\n\r\n", "does not match")],
)
def test_corrupt_record_raises_error(spark, tmp_path, block, complaint):
    # Deliberately corrupted for the test.
    header = f"WARC/1.0\r\nWARC-Payload-Digest: sha1:{sha1(b'hello')}\r\nContent-Length: 5\r\n\r\n"
    (tmp_path / "damaged.warc").write_bytes(header.encode() + block)
    with pytest.raises(PythonException, match=complaint):
        read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_generated_pages_round_trip(spark, data_dir):
    pages = queries.read_corpus_table(spark, str(data_dir), "pages").collect()
    expected = sorted(
        (row.page_id, len(row.html.encode()), sha1(row.html.encode())) for row in pages
    )
    assert (
        sorted(
            row[:3] for row in queries.archived_pages(spark, str(data_dir)).collect()
        )
        == expected
    )
