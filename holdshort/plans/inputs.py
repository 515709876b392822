"""Input tables of a data directory and their shared preprocessing steps."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from holdshort.operators.observations import enrich, flatten_location, normalize
from holdshort.parallel import spread
from holdshort.sinks.store import Store
from holdshort.sources.datasets import read_table, resolve_table_path
from holdshort.sources.topics import FolderTopic
from holdshort.streaming.archive import observe_messages
from holdshort.workspace import allocate_scratch_path


@dataclass
class Inputs:
    """Lazy views over a data directory, using the default settings."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def airports(self) -> DataFrame:
        """All known airports, tracked or not."""
        return self.table("airports")

    @cached_property
    def reports(self) -> DataFrame:
        """The archive's normalised position reports."""
        return normalize(flatten_location(self.table("position_reports")))

    @cached_property
    def observations(self) -> DataFrame:
        """Classified archive reports near a tracked airport."""
        return enrich(self.reports, self.airports)

    @cached_property
    def terminal_observations(self) -> DataFrame:
        """Observations from the terminal area feed."""
        return enrich(
            normalize(flatten_location(self.table("terminal_reports"))), self.airports
        )

    @cached_property
    def topic(self) -> FolderTopic:
        """The recorded position messages, as a topic to stream from."""
        return FolderTopic(
            resolve_table_path(self.spark, self.data_dir, "state_vectors")
        )

    @cached_property
    def message_observations(self) -> DataFrame:
        """Observations parsed from all recorded messages in batch mode."""
        return self.observe_messages("true")

    def observe_messages(self, predicate: Column | str) -> DataFrame:
        """Return observations from the recorded messages matching ``predicate``, filtering before parsing."""
        return observe_messages(
            spread(self.table("state_vectors").filter(predicate), "seq"), self.airports
        )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store on shared storage so that queries never modify their input."""
    return Store(spark, allocate_scratch_path(spark, "store"))
