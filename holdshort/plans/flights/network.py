"""Route network analysis: airport ranking and congestion propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from holdshort.functions.times import minutes_between
from holdshort.operators.joins import join_strategy
from holdshort.operators.ordering import earliest_per_key
from holdshort.plans.flights.legs import ROUTE_KEY, filter_inter_airport_legs
from holdshort.workspace import materialize

DAMPING = 0.85
TOLERANCE = 1e-10
_STEPS_PER_ROUND = 8


def rank_airports(legs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute each airport's flight-weighted PageRank and its inbound and outbound flight counts.

    Importance is proportional to the expected visits of random walks that start at every airport and
    continue with probability 0.85, which also handles dangling nodes. Legs are first aggregated into
    routes, and each iteration is a join against those routes.
    """
    routes = materialize(
        filter_inter_airport_legs(legs)
        .groupBy(ROUTE_KEY)
        .agg(count("*").alias("flights"))
    )
    inbound = routes.select(
        col("destination").alias("airport_icao"), col("flights").alias("flights_in")
    )
    outbound = routes.select(
        col("origin").alias("airport_icao"), col("flights").alias("flights_out")
    )
    nodes = (
        inbound.unionByName(outbound, allowMissingColumns=True)
        .groupBy("airport_icao")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("flights_in", "flights_out")
            )
        )
    )
    transitions = routes.join(nodes, col("origin") == col("airport_icao")).select(
        *ROUTE_KEY, (col("flights") / col("flights_out") * DAMPING).alias("chance")
    )
    visits = _compute_expected_visits(materialize(transitions), nodes, tolerance)
    importance = (col("visits") / visits.agg(F.sum("visits")).scalar()).alias(
        "importance"
    )
    return visits.join(nodes, "airport_icao").select(
        "airport_icao", importance, "flights_in", "flights_out"
    )


def propagate_peak_congestion(metrics: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the earliest time each airport is reachable by connecting flights from the most congested window.

    Each iteration expands the frontier of airports whose arrival time just improved, until it is empty.
    The state has at most one row per airport; as long as it is small enough to broadcast, legs are not shuffled.
    """
    edges = materialize(
        filter_inter_airport_legs(legs).select(*ROUTE_KEY, "start_ts", "end_ts")
    )
    peak_window = metrics.orderBy(
        desc("congestion_score"), "window_start", "airport_icao"
    ).limit(1)
    source = peak_window.select("airport_icao", col("window_start").alias("reached_at"))
    reached = materialize(source.withColumn("improved", lit(True)))
    strategy = join_strategy(edges.groupBy("destination").agg(F.min("end_ts")))
    while not (frontier := reached.filter("improved")).isEmpty():
        is_connection = (col("origin") == col("airport_icao")) & (
            col("start_ts") >= col("reached_at")
        )
        arrivals = edges.join(frontier.hint(strategy), is_connection).select(
            "destination", "end_ts", lit(True)
        )
        # The existing row wins ties, so only strictly earlier arrivals enter the next frontier.
        candidates = reached.withColumn("improved", lit(False)).union(arrivals)
        reached = materialize(
            earliest_per_key(candidates, ["airport_icao"], ["reached_at", "improved"])
        )
    start_time = reached.agg(F.min("reached_at")).scalar()
    return reached.select(
        "airport_icao",
        "reached_at",
        minutes_between(start_time, "reached_at").alias("minutes_after"),
    )


def _compute_expected_visits(
    transitions: DataFrame, nodes: DataFrame, tolerance: float
) -> DataFrame:
    """Iterate the expected random-walk visits per airport until convergence.

    Visits increase monotonically, and each round adds at most a fixed fraction of the previous round's
    increase, which bounds the remaining error.

    Visits are aggregated by airport, which is also the next step's join key. Each step therefore needs one
    shuffle, and all steps in a round reuse a single shuffle of the transitions.
    """
    initial_visits = visits = materialize(
        nodes.select("airport_icao", lit(1.0).alias("visits"))
    )
    decay, total = DAMPING**_STEPS_PER_ROUND, 0.0
    while True:
        for _ in range(_STEPS_PER_ROUND):
            outgoing = transitions.join(
                visits.hint("shuffle_hash"), col("origin") == col("airport_icao")
            )
            contributions = outgoing.select(
                "destination", col("visits") * col("chance")
            )
            visits = (
                initial_visits.union(contributions)
                .groupBy("airport_icao")
                .agg(F.sum("visits").alias("visits"))
            )
        visits = materialize(visits)
        previous_total = total
        [(total,)] = visits.agg(zeroifnull(F.sum("visits"))).collect()
        error_bound = (total - previous_total) * decay / (1 - decay)
        if error_bound <= tolerance * total:
            return visits
