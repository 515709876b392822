"""Queries about holding in the archive."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.operators import tracking
from holdshort.plans.holding import episodes
from holdshort.plans.holding.stacks import find_stack_areas
from holdshort.plans.inputs import Inputs


def holding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every holding episode in the archive, not just the latest per aircraft."""
    return tracking.holding_episodes(Inputs(spark, data_dir).observations)


def circling_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish holding patterns from level fly-bys by net turn angle."""
    return episodes.compute_episode_turns(Inputs(spark, data_dir).observations)


def holding_before_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holding time and airport congestion score before each landing."""
    return episodes.summarize_holding_before_landings(
        Inputs(spark, data_dir).observations
    )


def holding_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holding by airport and aircraft type: episode count, total duration and duration quantiles."""
    inputs = Inputs(spark, data_dir)
    return episodes.summarize_holding_by_type(
        tracking.episode_times(inputs.observations), inputs.table("aircraft_metadata")
    )


def holding_stack_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the areas around each airport in which aircraft hold."""
    return find_stack_areas(Inputs(spark, data_dir).observations)
