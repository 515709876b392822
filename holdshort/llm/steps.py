"""Helpers for shuffle-heavy jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest

from holdshort.workspace import allocate_scratch_path, short_lived

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_step(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` in shared storage and clean up intermediate tables and shuffle files.

    Spark otherwise retains shuffle files until garbage collection runs, so disk usage would grow with each step.
    """
    path = allocate_scratch_path(spark, "step")
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with short_lived(spark):
            df = build_df()
            df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup_setting)
    return spark.read.schema(df.schema).parquet(path)


def aggregate_for_skew_join(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Aggregate by ``key`` in preparation for a join to a potentially skewed DataFrame.

    Adaptive query execution (AQE) only splits skewed partitions if both sides are shuffled for the join. Wrapping
    the key in a no-op expression prevents the planner from reusing the aggregation's shuffle for the join.
    """
    return df.groupBy(key).agg(*agg_exprs).withColumn(key, greatest(key, key))
