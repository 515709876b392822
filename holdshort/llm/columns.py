"""Column helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FRACTION_BITS = 52


def text_or_empty(text: Column | str) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*keys), 64 - _FRACTION_BITS) + 0.5) / float(
        2**_FRACTION_BITS
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting columns with the same names."""
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
