"""The wire format of position messages: one flat JSON object, without a schema envelope."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from holdshort.functions.evaluation import evaluate_once

# Message fields as (column name, JSON name, data type).
FIELDS = (
    ("id", "id", "string"),
    ("callsign", "callsign", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("barometric_altitude", "barometricAltitude", "double"),
    ("geometric_altitude", "geometricAltitude", "double"),
    ("velocity", "velocity", "double"),
    ("on_ground", "onGround", "boolean"),
    ("heading", "heading", "double"),
    ("vertical_rate", "verticalRate", "double"),
)
FIELD_COLUMNS = tuple(column for column, _, _ in FIELDS)

_CORRUPT_RECORD_COLUMN = "_corrupt_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_strict_json(df: DataFrame, json_column: str, schema: str) -> DataFrame:
    """Add a ``parsed`` struct and a ``readable`` flag, true for strict JSON objects with valid field types."""
    parsed = from_json(
        json_column, f"{schema}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )
    return df.withColumn("parsed", evaluate_once(parsed)).withColumn(
        "readable",
        col("parsed").isNotNull() & col(f"parsed.{_CORRUPT_RECORD_COLUMN}").isNull(),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the ten ``payload`` fields. The fields are valid only where ``readable`` is true."""
    schema = ", ".join(f"{json_name} {data_type}" for _, json_name, data_type in FIELDS)
    fields = [
        col(f"parsed.{json_name}").alias(column) for column, json_name, _ in FIELDS
    ]
    return parse_strict_json(messages, "payload", schema).select(
        *messages.columns, "readable", *fields
    )


def parse(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages into flat position reports, without trimming values or applying defaults."""
    return decode(messages).filter("readable").select("seq", "ts", *FIELD_COLUMNS)


def encode() -> Column:
    """Return an expression that serializes a flat position report to a JSON payload."""
    fields = [col(column).alias(json_name) for column, json_name, _ in FIELDS]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
