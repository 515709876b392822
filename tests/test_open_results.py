"""Tests that check approximate or non-deterministic queries against exact values from the generated tables."""

import numpy as np
import pandas as pd
import pytest

from holdshort.plans.flights.queries import route_network_rank
from holdshort.plans.live import queries as live
from holdshort.plans.quality.queries import shared_address_bias
from holdshort.plans.traffic.queries import (
    approx_approach_profile,
    approx_distinct_aircraft,
)
from tests.compare import assert_same_rows, to_sorted_rows, run_statement


@pytest.fixture(scope="module")
def observations(data_dir):
    return run_statement("enrich_reports", data_dir).to_pandas()


def test_ingestion_round_trips_records_inside_bounding_box(spark, data_dir):
    records_df = spark.createDataFrame(run_statement("read_snapshots", data_dir))
    expected_df = records_df.selectExpr(
        "*", "location.lat AS latitude", "location.lon AS longitude"
    ).where("latitude BETWEEN 45 AND 49 AND longitude BETWEEN 6 AND 17")
    published_df = live.ingest_snapshots(spark, str(data_dir))
    assert to_sorted_rows(published_df.select("topic_partition").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    decoded_df = published_df.drop("topic_partition")
    assert_same_rows(decoded_df, expected_df.select(*decoded_df.columns))


def test_deduplication_keeps_one_source_row_per_message(spark, inputs):
    source_rows = set(
        to_sorted_rows(inputs.table("state_vectors"), "ts", "payload", "seq")
    )
    deduped_rows = to_sorted_rows(live.stream_dedupe_messages(spark, inputs.data_dir))
    assert set(deduped_rows) <= source_rows
    assert (
        len(deduped_rows)
        == len({row[:2] for row in deduped_rows})
        == len({row[:2] for row in source_rows})
        < len(source_rows)
    )


def test_watermarked_windows_differ_from_batch_only_by_late_data(
    spark, inputs, data_dir
):
    messages_pdf = (
        inputs.table("state_vectors").toArrow().to_pandas().sort_values("seq")
    )
    late_seqs = messages_pdf.seq[
        messages_pdf.ts.cummax() - messages_pdf.ts > pd.Timedelta(minutes=2)
    ]
    enriched_pdf = run_statement("stream_enrich_messages", data_dir).to_pandas()
    metrics_pdf = run_statement("message_metrics", data_dir).to_pandas()
    scores = metrics_pdf.set_index(["airport_icao", "window_start"]).congestion_score
    rows = to_sorted_rows(live.stream_bounded_delay_metrics(spark, inputs.data_dir))
    emitted = {row[:2]: row[3:] for row in rows}
    assert len(emitted) == len(rows)
    for key, group in enriched_pdf.groupby(
        ["airport_icao", enriched_pdf.ts.dt.floor("min")]
    ):
        if key[1] + pd.Timedelta(minutes=4) <= enriched_pdf.ts.max():
            late_count = group.icao24[group.seq.isin(late_seqs)].nunique()
            aircraft_count, score = emitted.pop(key, (0, 0.0))
            assert (
                0 <= group.icao24.nunique() - aircraft_count <= late_count
                and abs(score - scores[key]) <= 6 * late_count
            )
    assert not emitted


def test_wall_clock_metrics_use_last_backlog_message_per_aircraft(spark, data_dir):
    enriched_pdf = run_statement("stream_enrich_messages", data_dir).to_pandas()
    latest_pdf = enriched_pdf.sort_values("seq").drop_duplicates(
        ["airport_icao", "icao24"], keep="last"
    )
    expected_pdf = latest_pdf.groupby("airport_icao")[
        ["is_inbound", "is_holding"]
    ].sum()
    metrics_df = live.wall_clock_metrics(spark, str(data_dir))
    assert to_sorted_rows(
        metrics_df, "airport_icao", "inbound_count", "holding_count"
    ) == list(expected_pdf.itertuples(name=None))
