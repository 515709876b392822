"""Tests that compare column expressions with plain Python equivalents."""

import math
import random
import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from holdshort.functions import geo, times
from holdshort.functions.bands import SCORE_BANDS
from holdshort.functions.numeric import round_exact
from holdshort.functions.text import strip
from holdshort.settings import Settings
from tests.builders import distance_km, make_df


def evaluate(spark, rows, schema, expression):
    return (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )


@pytest.mark.parametrize("places", [1, 2])
def test_round_exact_matches_python_round(spark, places):
    rng = random.Random(1)
    values = [number / 10 ** (places + 1) for number in range(-20_000, 60_000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 20) for _ in range(5000)] + [
        1e308,
        5e-324,
    ]
    rounded = evaluate(
        spark, [(value,) for value in values], "x double", round_exact(col("x"), places)
    )
    assert rounded == [round(value, places) for value in values]


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        char
        for char in map(chr, range(sys.maxunicode))
        if char.isspace() and char not in separators
    ]
    texts = [
        pattern.format(space)
        for space in spaces
        for pattern in ("{0}a b", "a b{0} ", " {0}", "{0}é{0}")
    ]
    texts += ["", "a", "\x1fa", "\N{ZERO WIDTH SPACE}a"]
    stripped = evaluate(
        spark, [(text,) for text in [*texts, None]], "text string", strip("text")
    )
    assert stripped == [*(text.strip("".join(spaces)) for text in texts), None]


def test_haversine_matches_reference_from_identical_points_to_antipodes(spark):
    pairs = [
        (48.1, 16.5, 48.1, 16.5),
        (0.0, 179.9, 0.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (12.0, 5.0, -12.0, -175.0),
    ]
    rows = [
        ({"latitude": a, "longitude": b}, {"latitude": c, "longitude": d})
        for a, b, c, d in pairs
    ]
    schema = "a struct<latitude: double, longitude: double>, b struct<latitude: double, longitude: double>"
    *distances, null_distance = evaluate(
        spark, [*rows, (None, rows[0][1])], schema, geo.haversine_km(col("a"), col("b"))
    )
    assert distances == pytest.approx(
        [distance_km(pair[:2], pair[2:]) for pair in pairs], abs=1e-3
    )
    assert null_distance is None


def test_turn_uses_shortest_angle_and_treats_180_degrees_as_left(spark):
    headings = [
        (350.0, 10.0),
        (10.0, 350.0),
        (0.0, 180.0),
        (180.0, 0.0),
        (0.1, 180.0),
        (-10.0, 730.3),
    ]
    rows = [({"heading": before}, {"heading": after}) for before, after in headings]
    schema = "a struct<heading: double>, b struct<heading: double>"
    turns = evaluate(spark, rows, schema, geo.turn_tenths(col("a"), col("b")))
    assert turns == [200, -200, -1800, -1800, 1799, 203]


def test_time_arithmetic_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Vienna")
    before_dst = datetime(2025, 3, 29, 23, 30, tzinfo=UTC)
    before_epoch = times.EPOCH - times.MICROSECOND
    rows = [(before_dst,), (before_epoch,)]

    def evaluate_in_session(expression):
        return evaluate(session, rows, "ts timestamp", expression)

    assert evaluate_in_session(times.utc_date("ts")) == [
        date(2025, 3, 29),
        date(1969, 12, 31),
    ]
    assert evaluate_in_session(times.period_of_day("ts", times.HOUR)) == [23, 23]
    assert evaluate_in_session(times.shift_time("ts", times.DAY)) == [
        ts + times.DAY for (ts,) in rows
    ]
    assert evaluate_in_session(times.floor_time("ts", times.MINUTE)) == [
        before_dst,
        times.EPOCH - times.MINUTE,
    ]
    assert evaluate_in_session(times.ceil_time("ts", times.MINUTE)) == [
        before_dst,
        times.EPOCH,
    ]


def test_score_band_lower_bounds_are_inclusive(spark):
    scores = [29.5, 30.0, 50.0, 69.5, 70.0, math.inf, math.nan, None]
    labels = evaluate(
        spark, [(score,) for score in scores], "x double", SCORE_BANDS.label(col("x"))
    )
    assert labels == ["green", "yellow", "orange", "orange", "red", "red", None, None]


@pytest.mark.parametrize("text", ["45 49 6", "49 45 6 17", "45 49 17 6", "nan 49 6 17"])
def test_rejects_malformed_bounding_boxes(text):
    with pytest.raises(ValueError):
        geo.BoundingBox.parse(text)


@pytest.mark.parametrize(
    "wrong", [{"radius_km": -1}, {"radius_km": math.nan}, {"window": timedelta(0)}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
