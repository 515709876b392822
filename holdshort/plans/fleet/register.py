"""Load registry records into the lookup table of aircraft types and operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import METADATA, METADATA_RULES
from holdshort.sources.registry import ATTRIBUTES

REJECTED_RECORDS = Table(
    "refused_register_records",
    f"{METADATA.schema}, line_text string, reject_reason string",
)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reject_reason`` for records that are malformed, have no key or exceed length limits."""
    reason = when(col("well_formed"), col("reject_reason")).otherwise("malformed")
    return METADATA_RULES.check(records).withColumn("reject_reason", reason)


def deduplicate_aircraft(validated_df: DataFrame) -> DataFrame:
    """Keep the first valid record per ``icao24``, ordered by type, operator and year ascending with nulls last."""
    nulls_last_key = struct(
        *(struct(isnull(name), name).alias(name) for name in ATTRIBUTES)
    )
    return (
        validated_df.filter(col("reject_reason").isNull())
        .groupBy("icao24")
        .agg(F.min(nulls_last_key).alias("least"))
        .select("icao24", *(f"least.{name}.{name}" for name in ATTRIBUTES))
    )


def load_register(store: Store, records: DataFrame) -> None:
    """Insert new aircraft into the lookup table and quarantine rejected records.

    Existing aircraft are never updated, so the load is idempotent.
    """
    validated_df = validate_records(records).persist()
    try:
        with store.transaction():
            store.create(METADATA, REJECTED_RECORDS)
            store.replace(
                REJECTED_RECORDS, validated_df.filter(col("reject_reason").isNotNull())
            )
            store.insert_absent(METADATA, deduplicate_aircraft(validated_df))
    finally:
        validated_df.unpersist()


def diff_register(existing_metadata: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per aircraft that is added, missing or changed in ``records`` relative to the lookup table."""
    old_df, new_df = (
        df.select("icao24", struct(*ATTRIBUTES).alias(name))
        for name, df in (
            ("old", existing_metadata),
            ("new", deduplicate_aircraft(validate_records(records))),
        )
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "missing").otherwise("changed")
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ATTRIBUTES
        for side in ("old", "new")
    ]
    diff_df = old_df.join(new_df, "icao24", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff_df.select("icao24", change_type.alias("change"), *value_columns)
