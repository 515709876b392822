"""Severity colours for scores, runway load and holding time."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, isnan, lit, when


@dataclass(frozen=True)
class SeverityBands:
    """A base colour and ascending ``(threshold, colour)`` pairs for the more severe bands."""

    base: str
    steps: tuple[tuple[float, str], ...]

    def label(self, value: Column) -> Column:
        """Return the colour for ``value``, or null if it is null or NaN."""
        colour = when(value.isNull() | isnan(value), lit(None))
        for threshold, name in reversed(self.steps):
            colour = colour.when(value >= threshold, name)
        return colour.otherwise(self.base)

    def severity(self, colour: Column) -> Column:
        """Return the severity rank of ``colour``; higher is more severe."""
        return array_position(
            lit([self.base, *(name for _, name in self.steps)]), colour
        )


# The dashboard's colour thresholds.
SCORE_BANDS = SeverityBands("green", ((30, "yellow"), (50, "orange"), (70, "red")))
RUNWAY_BANDS = SeverityBands("green", ((5, "yellow"), (10, "red")))
HOLDING_BANDS = SeverityBands("yellow", ((5, "orange"), (10, "red")))
