"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest

from holdshort.operators.ordering import with_slice_parts
from holdshort.operators.tracking import runway_movements
from holdshort.plans.dashboard import panels
from holdshort.plans.dashboard import queries as dashboard
from holdshort.plans.dashboard.panels import latest_window
from holdshort.plans.holding.episodes import summarize_holding_before_landings
from holdshort.plans.quality.addresses import summarize_position_jumps
from holdshort.plans.reports.queries import filter_bounding_boxes
from holdshort.workspace import materialize, short_lived


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_enrichment_avoids_shuffles_python_udfs_and_higher_order_functions(
    inputs, plan_of
):
    plan = plan_of(inputs.observations)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Python|lambdafunction", plan)


def test_message_json_is_parsed_once_despite_downstream_filters(inputs, plan_of):
    assert (
        plan_of(
            inputs.message_observations.filter("is_holding AND callsign IS NOT NULL")
        ).count("from_json")
        == 1
    )


def test_bounding_box_filter_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(filter_bounding_boxes(spark, str(data_dir)), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(location.lat,45.0\)", plan)
    assert "velocity" not in plan


def test_merging_time_slices_reuses_exchange_and_scans_once(inputs, plan_of):
    jumps_df = summarize_position_jumps(inputs.reports)
    jumps_df.collect()
    plan = plan_of(jumps_df)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_latest_window_applies_group_limit_before_shuffle(inputs, plan_of):
    _, _, pre_shuffle_plan = plan_of(
        latest_window(inputs.table("stored_metrics"))
    ).partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "panel", [dashboard.congestion_over_time, dashboard.inbound_overview]
)
def test_panel_time_filter_is_pushed_down(spark, data_dir, plan_of, monkeypatch, panel):
    monkeypatch.setattr(panels, "with_row_number", lambda df: df)
    assert re.search(
        r"PushedFilters: .*GreaterThan(OrEqual)?\(ts,",
        plan_of(panel(spark, str(data_dir)), "formatted"),
    )


def test_congestion_series_is_sorted_by_time(spark, data_dir):
    times = (
        dashboard.congestion_over_time(spark, str(data_dir))
        .toArrow()["time"]
        .to_pylist()
    )
    assert len(set(times)) > 1 and times == sorted(times)


def test_holding_before_landings_does_not_rescan_position_reports(inputs):
    assert not [
        file
        for file in summarize_holding_before_landings(inputs.observations).inputFiles()
        if "position_reports" in file
    ]


def test_runway_movements_use_single_shuffle(inputs, plan_of):
    assert (
        len(re.findall(r"\bExchange", plan_of(runway_movements(inputs.observations))))
        == 1
    )


@pytest.mark.parametrize("size", [2_000, 200_000])
def test_hot_key_is_split_even_with_identical_timestamps(spark, size):
    skewed_df = spark.range(size).selectExpr(
        "'000001' AS icao24", "timestamp'2025-03-01' AS ts", "id AS seq"
    )
    part_counts_df = (
        with_slice_parts(skewed_df, ["icao24"], "part").groupBy("part").count()
    )
    assert max(row["count"] for row in part_counts_df.collect()) < size / 8


def test_short_lived_removes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived(spark):
        temp_df = materialize(retained_df)
        assert temp_df.count() == 3
    assert retained_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        temp_df.collect()
