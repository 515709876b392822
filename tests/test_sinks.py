"""Tests for the Parquet store and relational database sinks."""

import math

import pytest

from holdshort.functions.times import HOUR
from holdshort.sinks import store as store_module
from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import AIRPORTS, DETAIL_RULES, RESULT_TABLES, init_store
from tests.builders import airport, at, make_df
from tests.compare import to_sorted_rows

SCHEMA = "id string, ts timestamp, value int"
LOG_TABLE = Table("log", SCHEMA, time="ts", period=HOUR)
LATEST_TABLE = Table(
    "latest", SCHEMA, key=("id",), newest_by=("ts",), time="ts", period=HOUR
)


@pytest.fixture
def rows(spark, store):
    store.create(LOG_TABLE, LATEST_TABLE)
    return lambda *records: make_df(
        spark,
        [(key, second and at(second), value) for key, second, value in records],
        SCHEMA,
    )


def values(store, table, *bounds):
    return to_sorted_rows(store.read(table, *bounds), "id", "value")


def test_upsert_keeps_latest_row_and_breaks_ties_by_write_order(store, rows):
    store.upsert(LATEST_TABLE, rows(("a", 10, 1), ("b", 4000, 1), ("c", 10, 1)))
    store.upsert(LATEST_TABLE, rows(("a", 4000, 2), ("b", 10, 2), ("c", 10, 2)))
    assert values(store, LATEST_TABLE) == [("a", 2), ("b", 1), ("c", 2)]


def test_insert_absent_skips_existing_keys(store, rows):
    store.insert_absent(LATEST_TABLE, rows(("a", 10, 1)))
    store.insert_absent(LATEST_TABLE, rows(("a", 20, 2), ("b", 20, 2)))
    assert values(store, LATEST_TABLE) == [("a", 1), ("b", 2)]
    assert to_sorted_rows(store.last_added(LATEST_TABLE), "id") == [("b",)]


def test_range_replace_preserves_other_rows_and_reads_prune_partitions(store, rows):
    store.append(
        LOG_TABLE,
        rows(
            ("old", 10, 1), ("before", 3700, 1), ("inside", 3800, 1), ("open", None, 1)
        ),
    )
    untouched_files = store.read(LOG_TABLE, until=at(3600)).inputFiles()
    store.replace(LOG_TABLE, rows(("new", 3800, 2), ("outside", 20, 2)), since=at(3800))
    assert values(store, LOG_TABLE) == [("before", 1), ("new", 2), ("old", 1)]
    assert store.read(LOG_TABLE, until=at(3600)).inputFiles() == untouched_files
    assert not set(untouched_files) & set(
        store.read(LOG_TABLE, since=at(3600)).inputFiles()
    )
    assert store.newest_period(LOG_TABLE) == at(3600)


def test_failed_transaction_rolls_back(spark, store, rows):
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.append(LOG_TABLE, rows(("a", 10, 1)))
        store.notes["batch"] = 1
        raise ZeroDivisionError
    for reader in (store, Store(spark, store.path)):
        assert (values(reader, LOG_TABLE), reader.notes) == ([], {})


def test_reader_snapshot_is_isolated_from_later_commits(spark, store, rows):
    store.append(LOG_TABLE, rows(("a", 10, 1)))
    reader = Store(spark, store.path)
    store.replace(LOG_TABLE, rows(("b", 10, 2)))
    assert values(reader, LOG_TABLE) == [("a", 1)]


def test_second_concurrent_commit_fails(spark, store, rows):
    with pytest.raises(FileExistsError), store.transaction():
        store.append(LOG_TABLE, rows(("loser", 10, 1)))
        Store(spark, store.path).append(LOG_TABLE, rows(("winner", 10, 1)))
    assert values(Store(spark, store.path), LOG_TABLE) == [("winner", 1)]


def test_compacts_fragmented_partitions_and_deletes_only_current_run_directories(
    spark, store, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PERIOD", 2)
    monkeypatch.setattr(store_module, "KEPT_VERSIONS", 1)
    Store(spark, store.path).upsert(LATEST_TABLE, rows(("earlier run", 10, 0)))
    [previous_run_dir] = (tmp_path / "store" / "latest").iterdir()
    for value in range(6):
        store.upsert(LATEST_TABLE, rows(("a", 10, value)))
    assert values(store, LATEST_TABLE) == [("a", 5), ("earlier run", 0)]
    assert len(store.read(LATEST_TABLE).inputFiles()) == 2
    assert previous_run_dir.exists()
    assert len(list(previous_run_dir.parent.iterdir())) == 5


def test_compaction_skips_large_directories(spark, store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PERIOD", 3)
    store.upsert(
        LATEST_TABLE, rows(*((f"old{number}", 10, number) for number in range(5000)))
    )
    [large_file] = store.read(LATEST_TABLE).inputFiles()
    for value in range(5):
        store.upsert(LATEST_TABLE, rows(("old0", 10, -value)))
    assert (
        large_file in store.read(LATEST_TABLE).inputFiles()
        and len(store.read(LATEST_TABLE).inputFiles()) == 3
    )
    assert values(store, LATEST_TABLE)[:2] == [("old0", -4), ("old1", 1)]


def test_tombstoned_key_is_hidden_and_purged_by_full_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PERIOD", 2)
    table = Table(
        "findings",
        "id string, withdrawn boolean",
        key=("id",),
        withdrawn_if="withdrawn",
    )
    store.create(table)
    for batch in ([("a", False), ("b", False)], [("a", True)], [("c", False)]):
        store.upsert(table, make_df(spark, batch, table.schema))
    assert to_sorted_rows(store.read(table)) == [("b",), ("c",)]
    assert spark.read.parquet(*store.read(table).inputFiles()).count() == 2


def test_release_space_deletes_current_run_directories_and_lists_those_from_previous_runs(
    spark, store, rows, tmp_path
):
    Store(spark, store.path).append(LOG_TABLE, rows(("earlier run", 10, 0)))
    [previous_run_dir] = (tmp_path / "store" / "log").iterdir()
    store.append(LOG_TABLE, rows(("stale", 10, 1)))
    store.replace(LOG_TABLE, rows(("fresh", 10, 2)))
    assert (
        store.release_space() == []
        and len(list(previous_run_dir.parent.iterdir())) == 3
    )
    assert (
        store.release_space(kept_versions=0) == [str(previous_run_dir)]
        and len(list(previous_run_dir.parent.iterdir())) == 2
    )
    assert values(store, LOG_TABLE) == [("fresh", 2)]


def test_create_rejects_schema_mismatch(store):
    store.create(LOG_TABLE)
    with pytest.raises(ValueError):
        store.create(Table("log", "id string"))


def test_reinitializing_store_inserts_only_new_valid_airports(spark, store):
    initial_airports = [
        airport("LOWW"),
        airport("TOOLONG"),
        airport("NONE", name=None),
        airport("WIDE", city="é" * 80),
    ]
    init_store(store, make_df(spark, initial_airports, "airports"))
    init_store(
        store,
        make_df(
            spark,
            [airport("LOWW", radius_km=9.0), airport("LOWS", radius_km=9.0)],
            "airports",
        ),
    )
    assert to_sorted_rows(store.read(AIRPORTS), "icao_code", "radius_km") == [
        ("LOWS", 9.0),
        ("LOWW", 50.0),
        ("WIDE", 50.0),
    ]
    assert all(store.read(table).isEmpty() for table in RESULT_TABLES)


def test_validation_reports_first_failed_rule(spark, vienna):
    cases = [
        (0, "", "LOWW", None, None),
        (1, None, "LOWW", "x" * 21, "icao24_missing"),
        (2, "x" * 11, "LOWWX", None, "icao24_too_long"),
        (3, "a", "LOWWX", None, "airport_too_long"),
        (4, "a", "LOWW", "x" * 21, "callsign_too_long"),
        (5, "a", "ZZZZ", "\N{AIRPLANE DEPARTURE}" * 20, "airport_unknown"),
    ]
    details_df = make_df(
        spark, cases, "seq int, icao24 string, airport_icao string, callsign string"
    )
    assert to_sorted_rows(DETAIL_RULES.check(details_df, vienna)) == cases
