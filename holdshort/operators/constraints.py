"""Table constraints that separate valid and rejected rows, so invalid data does not fail the job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

# Reject reasons use the column name unless a shorter alias is defined here.
_DISPLAY_NAMES = {"airport_icao": "airport"}


@dataclass(frozen=True)
class ColumnConstraints:
    """Not-null and maximum-length constraints. Lengths are measured in code points."""

    required: Sequence[str]
    max_lengths: Mapping[str, int]

    def check(self, df: DataFrame, airports_df: DataFrame | None = None) -> DataFrame:
        """Add ``reject_reason``: the first violated constraint, or null for valid rows. Values are never truncated.

        If ``airports_df`` is provided, each row's ``airport_icao`` must also reference an airport in it.
        """
        checks = [(col(name).isNull(), name, "missing") for name in self.required]
        checks += [
            (length(name) > max_length, name, "too_long")
            for name, max_length in self.max_lengths.items()
        ]
        checked_df = df
        if airports_df is not None:
            airport_keys_df = airports_df.select(
                col("icao_code").alias("airport_icao"), lit(True).alias("_known")
            )
            checked_df = df.join(airport_keys_df, "airport_icao", "left")
            checks.append((col("_known").isNull(), "airport_icao", "unknown"))
        reasons = [
            when(is_invalid, f"{_DISPLAY_NAMES.get(name, name)}_{violation}")
            for is_invalid, name, violation in checks
        ]
        return checked_df.select(*df.columns, coalesce(*reasons).alias("reject_reason"))

    def accepted(
        self, df: DataFrame, airports_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows that satisfy all constraints."""
        return (
            self.check(df, airports_df)
            .filter(col("reject_reason").isNull())
            .drop("reject_reason")
        )
