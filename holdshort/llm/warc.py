"""Read and write WARC 1.1 archives as a table of record chunks.

A record is a sequence of ``(record_id, chunk_no, data)`` rows. The writer streams these rows into one gzip member
per record, and the reader streams them back with a running payload digest. Neither buffers a whole record,
so a payload can exceed both task memory and Spark's size limit for a single value.
"""

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    greatest,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from holdshort.files import HadoopDirectory
from holdshort.llm.columns import text_or_empty
from holdshort.llm.tasks import Batches, map_batches_to_rows, iter_rows
from holdshort.operators.joins import broadcast_if_small
from holdshort.workspace import materialize, short_lived

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
    }
    | {"bytes_so_far": pa.int64(), "sha1_so_far": pa.string(), "archive": pa.string()}
    | {"fields": pa.map_(pa.string(), pa.string()), "http_head": pa.binary()}
)
_ARCHIVE_SCHEMA = pa.schema({"archive": pa.string(), "n_records": pa.int64()})
# String constants for the WARC format.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WINDOW_BITS = 31
_GZIP_LEVEL = 3
_MAX_HEADER_BYTES = 16 * 1024 * 1024
_FILE_BUFFER_BYTES = 1024 * 1024
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


def archive_pages(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` becomes a ``response``
    and the rest become ``revisit`` records with no payload. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and a null ID sorts lowest. Record IDs are derived from row contents, so duplicate rows
    are written as identical records. Other columns are ignored. Empty input produces an empty directory.
    """
    spark = pages_df.sparkSession
    warc_date = lit(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = text_or_empty("html").cast("binary")
    uri = make_valid_utf8(coalesce("url", lit("about:blank")))
    captures_df = pages_df.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    captures_df = captures_df.withColumn(
        "record_id", _record_id("page_id", "uri", "sha1")
    )
    is_revisit = coalesce(col("original_id") != col("record_id"), lit(False))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original_uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    with short_lived(spark):
        originals_df = materialize(
            _find_original_records(
                captures_df.filter(octet_length("payload") >= min_revisit_bytes)
            )
        )
        records_df = captures_df.join(
            broadcast_if_small(originals_df), "sha1", "left"
        ).select(
            "record_id",
            create_map(
                *chain.from_iterable(
                    (lit(name), value) for name, value in fields.items()
                )
            ).alias("fields"),
            format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
            .cast("binary")
            .alias("http_head"),
            "sha1",
            when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        )
        return write_chunks(
            to_chunks(records_df, chunk_bytes), output_dir, in_order=True
        )


def to_chunks(records_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Explode ``payload`` into one or more ``(chunk_no, data)`` rows, replacing it with its size, ``payload_bytes``."""
    sized_df = records_df.withColumn("payload_bytes", octet_length("payload"))
    chunk_starts = sequence(lit(1), greatest("payload_bytes", lit(1)), lit(chunk_bytes))
    chunks = posexplode(
        transform(chunk_starts, lambda start: substring("payload", start, chunk_bytes))
    )
    return sized_df.select("*", chunks.alias("chunk_no", "data")).drop("payload")


def write_chunks(chunks_df: DataFrame, output_dir: str, in_order: bool = False) -> int:
    """Stream chunks into one archive per task in a new or empty directory and return the record count.

    Chunk 0 carries the record's header ``fields`` (a map), ``http_head``, ``payload_bytes`` and hexadecimal
    ``sha1``. Set ``in_order`` to skip the shuffle if each record's chunks are already contiguous and ordered.
    A missing chunk or digest mismatch fails the job. Archives are written to a temporary file and renamed on
    completion, so task retries overwrite them. Every executor must be able to reach ``output_dir`` through
    an Arrow filesystem.
    """
    target_dir = HadoopDirectory(chunks_df.sparkSession, output_dir)
    if target_dir.names():
        raise FileExistsError(f"{output_dir} is not empty")
    target_dir.create()
    output_uri = target_dir.uri().rstrip("/")

    def write_partition(batches: Batches) -> Iterator[tuple]:
        rows = iter_rows(batches, "data")
        if first_row := next(rows, None):
            archive_uri = (
                f"{output_uri}/part-{TaskContext.get().partitionId():05}.warc.gz"
            )
            fs, path = _open_filesystem(archive_uri)
            temp_path = posixpath.join(
                posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
            )
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_FILE_BUFFER_BYTES
            ) as sink:
                n_records = sum(
                    _write_record(sink, first_chunk, rows)
                    for first_chunk in chain([first_row], rows)
                )
            fs.move(temp_path, path)
            yield archive_uri, n_records

    if not in_order:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    ordered_df = chunks_df.select(
        "record_id", "chunk_no", "data", "fields", "http_head", "payload_bytes", "sha1"
    )
    [(total_records,)] = (
        map_batches_to_rows(ordered_df, write_partition, _ARCHIVE_SCHEMA)
        .agg(F.sum("n_records"))
        .collect()
    )
    return total_records or 0


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory into a DataFrame of chunks.

    Rows contain ``record_id``, ``chunk_no``, ``is_last``, ``data``, ``bytes_so_far``, ``sha1_so_far``, ``archive``,
    the header ``fields`` keyed by lowercase name, and the ``http_head`` preceding the payload, if any. A record
    with no payload has one empty chunk. A truncated archive or SHA-1 digest mismatch fails the job.
    """

    def read_partition(batches: Batches) -> Iterator[tuple]:
        for (archive_uri,) in iter_rows(batches, "archive"):
            fs, path = _open_filesystem(archive_uri)
            with fs.open_input_stream(path, compression=None) as raw_stream:
                stream = (
                    gzip.GzipFile(fileobj=raw_stream)
                    if archive_uri.endswith(".gz")
                    else io.BufferedReader(raw_stream)
                )
                while fields := _read_header_fields(stream):
                    yield from _read_block(stream, fields, archive_uri, chunk_bytes)

    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_batches_to_rows(
        files_df.select(col("_metadata.file_path").alias("archive")),
        read_partition,
        _CHUNK_SCHEMA,
    )


def resolve_revisits(chunks_df: DataFrame) -> DataFrame:
    """Return each record's ``record_id``, ``fields``, and computed ``payload_bytes`` and ``payload_digest``.

    A revisit takes its payload size and digest from the referenced record, whose header is added as
    ``original_fields``. All three are null if the referenced record is missing from the input.
    """
    payload_cols = (
        col("bytes_so_far").alias("payload_bytes"),
        col("sha1_so_far").alias("payload_digest"),
    )
    records_df = materialize(
        chunks_df.filter("is_last").select("record_id", "fields", *payload_cols)
    )
    is_revisit = col("fields")["warc-type"].eqNullSafe("revisit")
    originals_df = materialize(
        records_df.filter(~is_revisit).dropDuplicates(["record_id"])
    )
    revisits_df = (
        records_df.filter(is_revisit)
        .select(
            "record_id", "fields", col("fields")["warc-refers-to"].alias("original_id")
        )
        .join(
            originals_df.toDF(
                "original_id", "original_fields", *records_df.columns[2:]
            ),
            "original_id",
            "left",
        )
    )
    return records_df.filter(~is_revisit).unionByName(
        revisits_df.drop("original_id"), allowMissingColumns=True
    )


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID from the given columns."""
    digest = md5(to_json(struct(*key_cols)))
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_original_records(captures_df: DataFrame) -> DataFrame:
    """Return the canonical record (highest ``page_id``) for each duplicated payload."""
    latest_record = F.max(struct("page_id", "record_id", "uri"))
    duplicates_df = (
        captures_df.groupBy("sha1")
        .agg(latest_record.alias("latest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return duplicates_df.select("sha1", "latest.record_id", "latest.uri").toDF(
        "sha1", "original_id", "original_uri"
    )


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_record(
    sink: pa.NativeFile, first_chunk: tuple, remaining_rows: Iterator[tuple]
) -> int:
    record_id, _, _, fields, http_head, payload_bytes, sha1 = first_chunk
    http_head = http_head or b""
    header = {"WARC-Record-ID": record_id} | {
        name: value for name, value in fields if value is not None
    }
    header["WARC-Payload-Digest"] = (
        f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"
    )
    header["Content-Length"] = str(len(http_head) + payload_bytes)
    header_lines = (
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), ": ".join(field))
        for field in header.items()
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW_BITS)
    sink.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *header_lines, "", ""]).encode() + http_head
        )
    )
    digest, bytes_written = hashlib.sha1(), 0
    for expected_chunk_no, (chunk_record_id, chunk_no, data, *_) in enumerate(
        chain([first_chunk], remaining_rows)
    ):
        if (chunk_record_id, chunk_no) != (record_id, expected_chunk_no):
            raise ValueError(f"record {record_id} lacks chunk {expected_chunk_no}")
        sink.write(compressor.compress(data))
        digest.update(data)
        if (bytes_written := bytes_written + len(data)) >= payload_bytes:
            break
    if bytes_written != payload_bytes or (
        header["WARC-Type"] != "revisit" and digest.hexdigest() != sha1
    ):
        raise ValueError(
            f"the chunks of record {record_id} do not match its length and digest"
        )
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    return 1


def _read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's header, or return None at the end of the archive."""
    while (version_line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not version_line:
        return None
    header = re.sub(
        r"\r?\n[ \t]+",
        " ",
        _read_header_bytes(stream, _MAX_HEADER_BYTES).decode(errors="replace"),
    )
    split_lines = (line.partition(":") for line in header.split("\n"))
    fields = {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }
    if (
        not version_line.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts at {version_line[:40]!r}")
    return fields


def _read_header_bytes(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, consuming at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_block(
    stream: BinaryIO, fields: dict[str, str], archive_uri: str, chunk_bytes: int
) -> Iterator[tuple]:
    record_id = fields.get("warc-record-id")
    payload_bytes = int(fields["content-length"])
    http_head = None
    if fields.get("content-type", "").startswith("application/http"):
        http_head = _read_header_bytes(stream, min(payload_bytes, _MAX_HEADER_BYTES))
        payload_bytes -= len(http_head)
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        if len(data := stream.read(read_size)) < read_size:
            raise EOFError(f"{archive_uri} ends inside record {record_id}")
        digest.update(data)
        bytes_read += read_size
        yield record_id, chunk_no, bytes_read == payload_bytes, data, bytes_read, digest.hexdigest(), archive_uri, fields, http_head
        if bytes_read == payload_bytes:
            break
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    has_full_payload = fields.get("warc-type") != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    actual_digests = (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode().lower(),
    )
    if (
        algorithm == "sha1"
        and has_full_payload
        and expected_digest not in actual_digests
    ):
        raise ValueError(
            f"the payload of record {record_id} in {archive_uri} does not match its digest"
        )
