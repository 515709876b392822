"""Position service responses: one JSON body per poll, containing an array of nested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    posexplode,
    timestamp_seconds,
    xxhash64,
)

from holdshort.sources.datasets import SCHEMAS, stream_files
from holdshort.sources.messages import FIELDS, parse_strict_json

HTTP_OK = 200
HTTP_RATE_LIMITED = 429
_RESPONSES_PER_BATCH = 10_000

# Records have the same fields as messages, except that latitude and longitude are nested in a location struct.
_LOCATION = ("location", "location", "struct<lat: double, lon: double>")
_RECORD_FIELDS = [
    _LOCATION if field[0] == "latitude" else field
    for field in FIELDS
    if field[0] != "longitude"
]


def stream_polls(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream raw polls from a Parquet table or, with ``json``, from one file per successful response.

    A JSON file's ID is the hash of its path. Its timestamp is the ``time`` field, or else its modification time.
    """
    if file_format == "parquet":
        return stream_files(spark, path, SCHEMAS["poll_snapshots"])
    response_ts = timestamp_seconds(
        get_json_object("value", "$.time").try_cast("decimal(11, 0)")
    )
    return stream_files(
        spark, path, "value string", "text", _RESPONSES_PER_BATCH, wholetext="true"
    ).select(
        xxhash64("_metadata.file_path").alias("snapshot_id"),
        coalesce(response_ts, "_metadata.file_modification_time").alias("polled_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )


def deduplicate_successful_polls(snapshots: DataFrame) -> DataFrame:
    """Return successful polls with duplicates removed."""
    return (
        snapshots.filter(col("http_status") == HTTP_OK)
        .select("snapshot_id", "polled_at", "body")
        .distinct()
    )


def unpack(polls: DataFrame) -> DataFrame:
    """Explode each poll into typed, nested records with a 1-based ``record_no`` and the poll timestamp.

    A body that is truncated or contains any type mismatch yields no records.
    """
    record_schema = ", ".join(
        f"{json_name}: {data_type}" for _, json_name, data_type in _RECORD_FIELDS
    )
    return (
        parse_strict_json(polls, "body", f"states array<struct<{record_schema}>>")
        .filter("readable")
        .select(
            "snapshot_id",
            "polled_at",
            posexplode("parsed.states").alias("place", "record"),
        )
        .select(
            "snapshot_id",
            (col("place") + 1).alias("record_no"),
            col("polled_at").alias("ts"),
            *(
                col(f"record.{json_name}").alias(column)
                for column, json_name, _ in _RECORD_FIELDS
            ),
        )
    )
