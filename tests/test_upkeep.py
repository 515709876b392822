"""Tests that maintenance jobs are idempotent."""

from holdshort.plans.fleet.register import (
    REJECTED_RECORDS,
    diff_register,
    load_register,
)
from holdshort.plans.traffic.volumes import (
    DAILY_SKETCHES,
    estimate_distinct_aircraft,
    write_daily_sketches,
)
from holdshort.plans.upkeep.details import purge_stale
from holdshort.sinks.tables import (
    HISTORY,
    HOLDING,
    INBOUND,
    METADATA,
    METRICS,
    import_rows,
)
from holdshort.sources.registry import parse_lines
from tests.builders import at, make_df, make_observations, make_report
from tests.compare import to_sorted_rows


def test_loading_registry_twice_inserts_each_new_aircraft_once(spark, store):
    raw_lines = [
        "known\tNEW\t\t",
        "new\t\tAUA\t",
        "new\tB738\t\t",
        "new\tA320\t\t",
        "NEW\t\t\t",
        "\tA320\t\t",
        "short",
    ]
    raw_lines.append("new\t" + "0" * 101 + "\t\t")
    records_df = parse_lines(
        make_df(
            spark,
            [(n, "file", n, text) for n, text in enumerate(raw_lines, 2)],
            "registry_lines",
        )
    )
    import_rows(
        store,
        METADATA,
        make_df(spark, [("known", "OLD"), ("retired",)], "aircraft_metadata"),
    )
    for expected_inserts in (2, 0):
        load_register(store, records_df)
        assert store.last_added(METADATA).count() == expected_inserts
    expected = [("NEW", None), ("known", "OLD"), ("new", "A320"), ("retired", None)]
    assert to_sorted_rows(store.read(METADATA), "icao24", "typecode") == expected
    rejected_rows = to_sorted_rows(store.read(REJECTED_RECORDS), "reject_reason")
    assert rejected_rows == [
        ("icao24_missing",),
        ("malformed",),
        ("typecode_too_long",),
    ]
    unapplied_changes = to_sorted_rows(
        diff_register(store.read(METADATA), records_df), "icao24", "change"
    )
    assert unapplied_changes == [("known", "changed"), ("retired", "missing")]


def test_purge_retains_exactly_three_minutes_and_returns_deleted_counts(spark, store):
    for table, seconds in ((INBOUND, (-90_000, -1, 0)), (HOLDING, (-1, 180))):
        rows = [(str(second), "LOWW", at(second)) for second in seconds]
        import_rows(
            store,
            table,
            make_df(
                spark, rows, "icao24 string, airport_icao string, last_seen timestamp"
            ),
        )
    assert purge_stale(store) == {"inbound": 2, "holding": 1}
    assert purge_stale(store) == {"inbound": 0, "holding": 0}


def test_sketches_include_missing_addresses_and_count_each_aircraft_once_across_days(
    spark, store
):
    observations_df = make_observations(
        spark,
        [
            make_report(0, " "),
            make_report(0, None),
            make_report(0, "abc"),
            make_report(86_400, "ABC"),
        ],
    )
    for _ in range(2):
        write_daily_sketches(store, observations_df)
    estimates = to_sorted_rows(
        estimate_distinct_aircraft(store.read(DAILY_SKETCHES)), "level", "aircraft"
    )
    assert estimates == [
        ("airport", 3),
        ("airport_day", 1),
        ("airport_day", 3),
        ("all", 3),
    ]
