"""Aircraft registry queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdshort.plans.fleet.attribution import coverage, top_operators
from holdshort.plans.fleet.register import diff_register, load_register
from holdshort.plans.inputs import Inputs, create_scratch_store
from holdshort.sinks.tables import METADATA, import_rows
from holdshort.sources.registry import parse_lines


def parse_registry_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's quoted TSV records into four string columns and flag malformed records."""
    return parse_lines(Inputs(spark, data_dir).table("registry_lines")).drop(
        "line_text"
    )


def load_aircraft_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the registry and insert new aircraft into a copy of the lookup table."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    existing_metadata = inputs.table("aircraft_metadata")
    import_rows(store, METADATA, existing_metadata)
    load_register(store, parse_lines(inputs.table("registry_lines")))
    existing_keys = existing_metadata.select("icao24", lit(False).alias("is_new"))
    return (
        store.read(METADATA)
        .join(existing_keys, "icao24", "left")
        .fillna({"is_new": True})
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a new registry against the lookup table, including changes that the insert-only load ignores."""
    inputs = Inputs(spark, data_dir)
    return diff_register(
        inputs.table("aircraft_metadata"), parse_lines(inputs.table("registry_lines"))
    )


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per airport with a known type, and those unmatched because of unnormalized join keys."""
    inputs = Inputs(spark, data_dir)
    return coverage(inputs.observations, inputs.table("aircraft_metadata"))


def operator_congestion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by contribution to each airport's congestion score."""
    inputs = Inputs(spark, data_dir)
    return top_operators(inputs.observations, inputs.table("aircraft_metadata"))
