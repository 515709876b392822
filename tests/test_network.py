"""Tests for the iterative graph algorithms on the route network."""

import pytest

from holdshort.plans.flights.network import rank_airports, propagate_peak_congestion
from tests.builders import at, make_df
from tests.compare import to_sorted_rows

# (origin, destination, departure minute, arrival minute)
FLIGHTS = [
    ("A", "B", 10, 200),
    ("A", "C", 10, 20),
    ("C", "B", 20, 30),
    ("B", "D", 30, 40),
    ("D", "A", 50, 60),
    ("A", "E", 9, 15),
    ("F", "F", 70, 80),
    ("D", None, 70, 80),
]


@pytest.fixture(scope="module")
def legs(spark):
    rows = [
        (origin, destination, at(60 * start), at(60 * end))
        for origin, destination, start, end in FLIGHTS
    ]
    return make_df(
        spark,
        rows,
        "origin string, destination string, start_ts timestamp, end_ts timestamp",
    )


def test_ranks_satisfy_pagerank_equations_with_dangling_node(legs):
    ranks = dict(to_sorted_rows(rank_airports(legs), "airport_icao", "importance"))
    share_from_a = ranks["A"] / 3
    contribs = {
        "A": ranks["D"],
        "B": share_from_a + ranks["C"],
        "C": share_from_a,
        "D": ranks["B"],
        "E": share_from_a,
    }
    teleport = (0.15 + 0.85 * ranks["E"]) / 5
    assert ranks == pytest.approx(
        {code: teleport + 0.85 * share for code, share in contribs.items()}, abs=1e-10
    )


def test_congestion_propagates_by_earliest_arrival_and_skips_departed_flights(
    spark, legs
):
    windows = [("F", at(600), 9.0), ("A", at(600), 9.0), ("A", at(0), 8.0)]
    metrics_df = make_df(
        spark,
        windows,
        "airport_icao string, window_start timestamp, congestion_score double",
    )
    reached = to_sorted_rows(
        propagate_peak_congestion(metrics_df, legs), "airport_icao", "minutes_after"
    )
    assert reached == [("A", 0.0), ("B", 20.0), ("C", 10.0), ("D", 30.0)]
