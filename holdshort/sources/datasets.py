"""Readers for the Parquet tables in a data directory, with explicit schemas to avoid schema inference."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.files import HadoopDirectory

SCHEMAS = {
    "position_reports": """
        seq bigint, ts timestamp, id string, callsign string, location struct<lat: double, lon: double>,
        barometric_altitude double, geometric_altitude double, velocity double, on_ground boolean,
        heading double, vertical_rate double""",
    "state_vectors": "seq bigint, ts timestamp, topic_partition int, message_key string, payload string",
    "poll_snapshots": "snapshot_id bigint, feed_id bigint, polled_at timestamp, http_status int, body string",
    "airports": """
        icao_code string, name string, city string, country string, latitude double, longitude double,
        radius_km double, tracked_ordinal int""",
    "registry_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "aircraft_metadata": "icao24 string, typecode string, operatoricao string, built string",
    "stored_metrics": """
        airport_icao string, window_start timestamp, window_end timestamp, inbound_count bigint,
        outbound_count bigint, arrivals bigint, departures bigint, holding_count bigint, runway_load bigint,
        congestion_score double""",
    "stored_history": """
        history_id bigint, airport_icao string, ts timestamp, congestion_score double, inbound_count bigint,
        holding_count bigint""",
    "stored_inbound": """
        icao24 string, airport_icao string, callsign string, latitude double, longitude double,
        altitude_m double, velocity_ms double, heading double, on_ground boolean, distance_km double,
        last_seen timestamp""",
    "stored_holding": """
        icao24 string, airport_icao string, callsign string, altitude_m double, holding_since timestamp,
        holding_duration_min double, last_seen timestamp""",
    "holding_labels": "seq bigint, circling boolean",
}
SCHEMAS["terminal_reports"] = SCHEMAS["position_reports"]
_FILES_PER_PARTITION = 16
# By default, a file stream silently skips files over a week older than the newest one, such as backfilled files.
_MAX_FILE_AGE = "365000d"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's Parquet file or directory path. Raise if missing, since a stream would treat it as empty."""
    directory = HadoopDirectory(spark, data_dir)
    entry = f"{name}.parquet"
    if not directory.exists(entry):
        raise FileNotFoundError(f"{data_dir} has no {entry}")
    return f"{directory.path}/{entry}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a directory or a single file, oldest files first.

    Each micro-batch reads at most ``files_per_batch`` files; the default scales with the shuffle partition count.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    max_files = files_per_batch or _FILES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    reader = spark.readStream.schema(schema)
    reader = reader.options(
        maxFilesPerTrigger=max_files, maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.load(f"{parent}{separator}{{{name}}}", file_format, **options)
