"""Tests that compare skew-aware operators with plain Python equivalents. One hot key holds a third of the rows."""

import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdshort.functions.times import HOUR
from holdshort.operators import ordering
from holdshort.operators.joins import LookupTable
from holdshort.operators.quantiles import medians, quantile_rank, values_at_ranks
from holdshort.operators.sessions import SessionSpec
from tests.builders import at, make_df
from tests.compare import to_sorted_rows


@pytest.fixture(scope="module")
def events():
    """Generate events spanning midnight, with tied timestamps, long gaps and single-row keys."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 400 + [f"key{rng.randrange(12)}" for _ in range(795)] + list("vwxyz")
    )
    return [
        {
            "key": key,
            "ts": at(30 * rng.randint(-700, 700)),
            "seq": seq**3,
            "value": float(rng.randint(-50, 50)),
        }
        for seq, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    return make_df(
        spark, events, "key string, ts timestamp, seq bigint, value double"
    ).repartition(5)


@pytest.fixture(scope="module")
def by_key(events):
    grouped = defaultdict(list)
    for event in sorted(events, key=lambda event: (event["ts"], event["seq"])):
        grouped[event["key"]].append(event)
    return grouped


@pytest.fixture(params=[45, 600], ids=["short slices", "long slices"])
def any_slice(spark, request):
    spark.conf.set(ordering.SLICE_SECONDS_SETTING, request.param)
    assert ordering.get_slice_duration() == timedelta(seconds=request.param)
    yield
    spark.conf.unset(ordering.SLICE_SECONDS_SETTING)


def test_selects_latest_and_earliest_row_per_key(table, by_key):
    for select_fn, index in (
        (ordering.latest_per_key, -1),
        (ordering.earliest_per_key, 0),
    ):
        assert to_sorted_rows(select_fn(table, ["key"])) == sorted(
            tuple(rows[index].values()) for rows in by_key.values()
        )


def test_with_previous_adds_preceding_row(table, by_key, any_slice):
    result_df = ordering.with_previous(table, ["key"], ["seq"]).select(
        "seq", col("previous.seq").alias("before")
    )
    pairs = [
        pair for rows in by_key.values() for pair in pairwise([{"seq": None}, *rows])
    ]
    assert to_sorted_rows(result_df) == sorted(
        (row["seq"], prev["seq"]) for prev, row in pairs
    )


def test_with_upcoming_adds_first_match_at_or_after_each_row(table, by_key, any_slice):
    result_df = ordering.with_upcoming(table, ["key"], col("value") > 45)
    assert to_sorted_rows(
        result_df.select("seq", col("upcoming.seq").alias("target"))
    ) == sorted(
        (
            row["seq"],
            next(
                (
                    candidate["seq"]
                    for candidate in rows[index:]
                    if candidate["value"] > 45
                ),
                None,
            ),
        )
        for rows in by_key.values()
        for index, row in enumerate(rows)
    )


def test_moving_sum_across_midnight(table, by_key):
    result_df = ordering.with_moving_aggregates(
        table, ["key"], "ts", {"total": (F.sum("value"), HOUR, 2 * HOUR)}
    )
    assert to_sorted_rows(result_df, "seq", "total") == sorted(
        (
            row["seq"],
            sum(
                other["value"]
                for other in rows
                if -HOUR <= other["ts"] - row["ts"] <= 2 * HOUR
            ),
        )
        for rows in by_key.values()
        for row in rows
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_running_max_is_independent_of_split_points(table, events, balanced):
    splits = ordering.compute_quantile_splits(table, "seq") if balanced else []
    result_df = ordering.with_running_max(table, "seq", "ts", "newest", splits)
    assert [max_ts for _, max_ts in to_sorted_rows(result_df, "seq", "newest")] == list(
        accumulate((e["ts"] for e in events), max)
    )


def test_row_numbers_follow_sort_order_across_partitions(table, events):
    sorted_df = table.repartitionByRange(7, "value", "seq").sortWithinPartitions(
        "value", "seq"
    )
    expected = sorted(events, key=lambda event: (event["value"], event["seq"]))
    actual = to_sorted_rows(ordering.with_row_number(sorted_df), "row_no", "seq")
    assert actual == [
        (row_no, event["seq"]) for row_no, event in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("gap", [timedelta(seconds=90), timedelta(minutes=25)])
def test_sessionization_matches_reference(table, by_key, gap, any_slice):
    step_metrics = {"moved": lambda prev, curr: F.abs(curr["value"] - prev["value"])}
    sessions_df = SessionSpec(
        ["key"], gap, ["value"], step_metrics, {"peak": col("value")}
    ).of(table)
    expected_sessions = []
    for rows in by_key.values():
        for prev, row in pairwise([None, *rows]):
            if prev is None or row["ts"] - prev["ts"] > gap:
                expected_sessions.append([])
            expected_sessions[-1].append(row)
    expected = []
    for session in expected_sessions:
        values = [row["value"] for row in session]
        total_abs_change = sum(abs(curr - prev) for prev, curr in pairwise(values))
        expected.append(
            (
                session[0]["seq"],
                session[-1]["ts"],
                len(session),
                total_abs_change,
                max(values),
            )
        )
    assert to_sorted_rows(
        sessions_df.select("first.seq", "last.ts", "reports", "moved", "peak")
    ) == sorted(expected)


def test_exact_quantiles(spark):
    rng = random.Random(4)
    groups = {
        "close": [1000 + rng.random() for _ in range(1000)],
        "wide": [rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(501)],
        "equal": [7.0] * 10,
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, rows, "key string, value double")
    expected_p90 = {
        key: sorted(values)[math.ceil(len(values) * 9 / 10) - 1]
        for key, values in groups.items()
    }
    assert (
        dict(
            to_sorted_rows(
                values_at_ranks(df, ["key"], "value", {"p90": quantile_rank(9, 10)})
            )
        )
        == expected_p90
    )
    expected_medians = {
        key: statistics.median(values) for key, values in groups.items()
    }
    assert (
        dict(to_sorted_rows(medians(df, ["key"], "value", "median")))
        == expected_medians
    )


@pytest.mark.parametrize("limit_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_lookup_join_neither_adds_nor_drops_rows(spark, table, events, limit_bytes):
    names = {"hot": "H", "key1": None, "v": "V", "absent": "A"}
    lookup = LookupTable(
        make_df(spark, list(names.items()), "key string, name string"),
        "key",
        limit_bytes,
    )
    joined_df = lookup.left_join(table, spread_by=col("seq"))
    assert to_sorted_rows(joined_df, "seq", "name") == [
        (event["seq"], names.get(event["key"])) for event in events
    ]
