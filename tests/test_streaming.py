"""Tests for the streaming jobs on synthetic feeds, covering late data, restarts and retries."""

import gzip
import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count

import pytest

from holdshort.functions.times import MINUTE
from holdshort.plans.live.drills import run_until_crash
from holdshort.plans.live.queries import stream_dedupe_messages
from holdshort.settings import Settings
from holdshort.sinks.store import Store
from holdshort.sinks.tables import HISTORY, HOLDING, INBOUND, METRICS, RESULT_TABLES
from holdshort.sources.alpine import ALPINE_BOX
from holdshort.sources.snapshots import stream_polls
from holdshort.sources.topics import FolderTopic, RecordFolder, from_kafka_records
from holdshort.streaming import aircraft, archive, detectors, windows
from holdshort.streaming.ingest import PUBLISHED_SCHEMA, start_ingestion
from holdshort.streaming.job import QUARANTINE, CongestionJob
from holdshort.streaming.system import process_backlog
from holdshort.streaming.watermarked import run_watermarked
from tests.builders import (
    CLIMBING,
    DESCENDING,
    PARKED,
    airport,
    at,
    make_df,
    messages,
    make_report,
    make_snapshot_body,
)
from tests.compare import to_sorted_rows


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"), files_per_batch=1)


@pytest.fixture
def send(spark, topic):
    """Return a function that publishes reports as a single micro-batch."""
    first_seqs = count(0, 1000)

    def publish(*reports):
        first_seq = next(first_seqs)
        topic.publish(
            messages(spark, list(reports), first_seq).coalesce(1), f"from-{first_seq}"
        )

    return publish


@pytest.fixture
def job(topic, store, vienna):
    """Return a factory that builds a job with the given branches and records its starting offset."""

    def make_job(*branches, **options):
        congestion_job = CongestionJob(
            topic, store, vienna, branches=branches, **options
        )
        congestion_job.prepare()
        return congestion_job

    return make_job


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch commits."""
    last_commit = max(
        checkpoint_dir.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink()


def test_late_reports_merge_streamed_and_imported_holding_episodes(
    spark, store, job, send
):
    idle_row = ("idle", "LOWW", None, None, at(0), None, at(9))
    imported_rows = [
        ("abc123", "LOWW", "OLD", 2000.0, at(-500), None, at(-180)),
        idle_row,
    ]
    aircraft.import_holding(store, make_df(spark, imported_rows, "stored_holding"))
    holding_job = job(aircraft.HOLDING_BRANCH)
    send(make_report(181), make_report(400, callsign=None))
    assert to_sorted_rows(holding_job.run().read(HOLDING), "icao24", "holding_since")[
        0
    ] == ("abc123", at(400))
    send(make_report(0), make_report(1), make_report(300))
    assert to_sorted_rows(holding_job.run().read(HOLDING)) == [
        ("abc123", "LOWW", None, 3000.0, at(-500), 15.0, at(400)),
        idle_row,
    ]


def test_lost_contact_is_detected_via_other_traffic_and_retracted_when_gap_is_filled(
    job, send
):
    lost_contact_job = job(detectors.LOST_CONTACT_BRANCH)

    def detect_lost_contacts_after(*reports):
        send(*reports)
        return to_sorted_rows(
            lost_contact_job.run().read(detectors.LOST_CONTACTS),
            "last_seen",
            "resumed_at",
        )

    assert (
        detect_lost_contacts_after(
            make_report(0, **DESCENDING), make_report(119, "other")
        )
        == []
    )
    assert detect_lost_contacts_after(make_report(90_000, "other")) == [(at(0), None)]
    assert detect_lost_contacts_after(make_report(90_001, **PARKED)) == [
        (at(0), at(90_001))
    ]
    assert detect_lost_contacts_after(make_report(100, **PARKED)) == []


def test_late_report_can_retract_alert(job, send):
    alerts_job = job(windows.METRICS_BRANCH.then(windows.ALERTS_STEP))
    send(*(make_report(10, f"plane{n}") for n in range(10)), make_report(200_000))
    alerts = to_sorted_rows(
        alerts_job.run().read(windows.CONGESTION_ALERTS),
        "window_start",
        "band",
        "direction",
    )
    assert alerts == [(at(0), "yellow", "up"), (at(199_980), "green", "down")]
    send(make_report(20, "plane0", **CLIMBING))
    assert alerts_job.run().read(windows.CONGESTION_ALERTS).isEmpty()


def test_invalid_messages_are_quarantined_once_despite_batch_retry(job, send, tmp_path):
    inbound_job = job(aircraft.INBOUND_BRANCH)
    # The truncated payload is synthetic. A batch with no observations must also succeed.
    invalid_position_reports = [
        make_report(0, place=position)
        for position in ((None, 1.0), (91.0, 1.0), (0.0, 0.0))
    ]
    send(make_report(0, payload='{"id":'), *invalid_position_reports)
    send(
        make_report(1, "x" * 11, **DESCENDING),
        make_report(1, "y" * 11, **CLIMBING),
        make_report(1, **DESCENDING),
    )
    inbound_job.run()
    delete_last_commit(tmp_path / "store" / "_progress" / "congestion-1")
    store = inbound_job.run()
    expected = [
        ("bad_position", None),
        ("icao24_too_long", None),
        ("no_position", None),
        ("unreadable", '{"id":'),
    ]
    assert to_sorted_rows(store.read(QUARANTINE), "reason", "payload") == expected
    assert to_sorted_rows(store.read(INBOUND), "icao24") == [("abc123",)]


def test_running_job_skips_backlog_and_processes_new_messages(job, send):
    send(make_report(0, "backlog"))
    live_job = job(windows.METRICS_BRANCH.then(windows.HISTORY_STEP))
    query = live_job.start(interval=timedelta(milliseconds=100))
    try:
        send(make_report(60))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_rows(live_job.output.read(HISTORY), "ts", "congestion_score") == [
        (at(120), 3.0)
    ]
    with pytest.raises(ValueError, match="rewind"):
        replace(live_job, settings=Settings(window=5 * MINUTE)).run()


def test_max_lateness_evicts_old_state_but_retains_results(job, send):
    metrics_job = job(windows.METRICS_BRANCH, max_lateness=10 * MINUTE)
    send(make_report(0), make_report(300_000), make_report(300_000, "witness"))
    send(make_report(1, "too late"), make_report(299_400, "in time"))
    store = metrics_job.run()
    assert to_sorted_rows(store.read(QUARANTINE), "icao24", "reason") == [
        ("too late", "too_late")
    ]
    assert to_sorted_rows(store.read(METRICS), "window_start") == [
        (at(0),),
        (at(299_400),),
        (at(300_000),),
    ]
    assert to_sorted_rows(store.read(windows.SIGHTINGS), "window_start") == [
        (at(299_400),),
        (at(300_000),),
        (at(300_000),),
    ]


def test_future_timestamps_from_one_aircraft_do_not_make_other_reports_late(job, send):
    metrics_job = job(windows.METRICS_BRANCH, max_lateness=10 * MINUTE)
    send(make_report(0), make_report(9_000_000, "fast clock"))
    send(make_report(9_000_001, "fast clock"))
    send(make_report(60))
    store = metrics_job.run()
    assert store.read(QUARANTINE).isEmpty() and (at(60),) in to_sorted_rows(
        store.read(METRICS), "window_start"
    )


def test_rewind_does_not_duplicate_rows(spark, job, send):
    enrichment_job = job(
        aircraft.build_inbound_enrichment_branch(
            make_df(spark, [], "aircraft_metadata")
        )
    )
    send(make_report(0, payload=""), make_report(0, **DESCENDING))
    enrichment_job.run()
    store = enrichment_job.run(rewind=True)
    assert (
        store.read(QUARANTINE).count(),
        store.read(aircraft.IDENTIFIED_INBOUND).count(),
    ) == (1, 1)


def test_long_airport_code_is_written_to_all_result_tables(spark, topic, store, send):
    send(make_report(0, rate=-1.5))
    CongestionJob(topic, store, make_df(spark, [airport("LOWWX")], "airports")).run(
        rewind=True
    )
    assert [
        to_sorted_rows(store.read(table), "airport_icao") for table in RESULT_TABLES
    ] == [[("LOWWX",)]] * 4


def test_batch_prunes_old_partitions_and_writes_only_affected_aircraft(
    job, send, tmp_path
):
    alerts_branch = windows.METRICS_BRANCH.then(windows.ALERTS_STEP)
    detection_job = job(
        alerts_branch, detectors.CIRCLING_BRANCH, detectors.LOST_CONTACT_BRANCH
    )

    def make_traffic(start):
        circling_reports = [
            make_report(start + 20 * n, f"c{start}-{k}", heading=90.0 * n)
            for n in range(4)
            for k in range(12)
        ]
        return circling_reports + [
            make_report(start, f"s{start}-{k}", **DESCENDING) for k in range(12)
        ]

    send(*make_traffic(0), *make_traffic(200_000), make_report(200_500, "clock"))
    detection_job.run()
    # Corrupt the first day's partitions so that the batch fails if it reads any of their rows.
    for file in (tmp_path / "store").glob("*/*/period=2025-03-01*/*.parquet"):
        file.write_bytes(b"unreadable")
    send(make_report(199_900, "late", rate=-1.5))
    store = detection_job.run()
    detector_tables = [
        detectors.TURNS,
        detectors.CIRCLING_ALERTS,
        detectors.CONTACTS,
        detectors.LOST_CONTACTS,
    ]
    assert [store.last_added(table).count() for table in detector_tables] == [
        1,
        0,
        1,
        1,
    ]
    alerts = to_sorted_rows(
        store.last_added(windows.CONGESTION_ALERTS),
        "window_start",
        "previous_band",
        "band",
    )
    assert alerts == [
        (at(199_860), "yellow", "green"),
        (at(199_980), "green", "orange"),
    ]


def test_injected_crash_occurs_between_writes(topic, store, vienna, send):
    send(make_report(0))
    send(make_report(60))
    interrupted_job = CongestionJob(topic, store, vienna)
    assert run_until_crash(interrupted_job, completed_batches=1)
    assert (store.read(METRICS).count(), store.read(HISTORY).count()) == (1, 1)
    assert interrupted_job.run().read(HISTORY).count() == 2


def test_snapshots_are_scored_in_poll_order_regardless_of_arrival_order(
    spark, store, vienna, tmp_path
):
    landing_dir = str(tmp_path / "landed")
    broker = RecordFolder(str(tmp_path / "broker"))
    scoring_job = CongestionJob(broker, store, vienna)
    invalid_report = make_report(0, "x" * 11, **PARKED)
    for snapshot_id, reports in (
        (8, [make_report(0), make_report(0, **PARKED), invalid_report]),
        (7, [make_report(0, **CLIMBING)]),
    ):
        poll = (snapshot_id, 1, at(30), 200, make_snapshot_body(reports))
        make_df(spark, [poll], "poll_snapshots").write.parquet(landing_dir, "append")
        process_backlog(stream_polls(spark, landing_dir), [ALPINE_BOX], scoring_job)
    replayed_df = from_kafka_records(
        spark.read.parquet(broker.path, recursiveFileLookup=True)
    )
    broker.publish(replayed_df.union(replayed_df), "resent")
    scoring_job.run()
    assert to_sorted_rows(store.read(METRICS), "window_start", "congestion_score") == [
        (at(0), 7.0)
    ]
    assert to_sorted_rows(store.read(QUARANTINE), "reason") == [("icao24_too_long",)]


def test_wall_clock_mode_uses_processing_time_and_treats_no_report_as_late(job, send):
    wall_clock_job = job(windows.METRICS_BRANCH, wall_clock=True)
    send(make_report(500_000), make_report(0, **PARKED), make_report(-900_000, "other"))
    run_started_at = datetime.now(UTC)
    [(window_start, window_end, score)] = to_sorted_rows(
        wall_clock_job.run().read(METRICS),
        "window_start",
        "window_end",
        "congestion_score",
    )
    assert run_started_at < window_end and window_start <= datetime.now(UTC)
    assert score == 3.5 + 3.0


def test_watermark_closes_windows_once_and_counts_dropped_rows(
    spark, topic, send, vienna, tmp_path
):
    send(make_report(10, "a"), make_report(150, "a"))
    send(
        make_report(40, "straggler"),
        make_report(20, "a", **PARKED),
        make_report(400, "a"),
    )
    send(make_report(410, "a"))
    send(make_report(50, "too late"))
    result = run_watermarked(
        archive.observe_messages(topic.stream(spark), vienna), str(tmp_path / "windows")
    )
    assert to_sorted_rows(
        result.windows, "window_start", "aircraft", "congestion_score"
    ) == [(at(0), 2, 6.5), (at(120), 1, 3.0)]
    assert (result.closed_until, result.dropped_rows) == (at(290), 1)


def test_deduplicates_across_batches_restarts_and_feeds(spark, topic, send, store):
    unique_reports = [
        make_report(0, payload="a"),
        make_report(0, payload="a "),
        make_report(0, payload=""),
        make_report(0, payload=None),
    ]
    send(*unique_reports, *unique_reports)
    send(make_report(90_000, payload="a"))
    archive.start_deduplication(topic.stream(spark), store).awaitTermination()
    send(*unique_reports)
    for name in ("deduplication", "the-same-feed-again"):
        store = Store(spark, store.path)
        archive.start_deduplication(topic.stream(spark), store, name).awaitTermination()
    deduplicated_rows = to_sorted_rows(
        store.read(archive.DISTINCT_MESSAGES), "ts", "payload"
    )
    assert deduplicated_rows == [
        (at(0), None),
        (at(0), ""),
        (at(0), "a"),
        (at(0), "a "),
        (at(90_000), "a"),
    ]


def test_ingestion_publishes_each_snapshot_exactly_once_despite_crash(
    spark, store, tmp_path
):
    class FailAfterPublishTopic(FolderTopic):
        def publish(self, messages, segment):
            super().publish(messages, segment)
            raise ConnectionError

    landing_dir = str(tmp_path / "landed")
    output_topic = FolderTopic(str(tmp_path / "published"), "json")
    body = make_snapshot_body(
        [
            make_report(0),
            make_report(0, place=(0.0, 0.0)),
            make_report(0, place=(49.0, 17.0)),
        ]
    )

    def write_snapshots(*snapshot_ids):
        rows = [
            (snapshot_id, 1, at(snapshot_id), 200, body) for snapshot_id in snapshot_ids
        ]
        make_df(spark, rows, "poll_snapshots").write.parquet(landing_dir, "append")

    write_snapshots(1, 1)
    polls_df = stream_polls(spark, landing_dir)
    with pytest.raises(Exception, match="ConnectionError"):
        start_ingestion(
            polls_df,
            [ALPINE_BOX],
            FailAfterPublishTopic(output_topic.path, "json"),
            store,
        ).awaitTermination()
    write_snapshots(1, 2)
    start_ingestion(polls_df, [ALPINE_BOX], output_topic, store).awaitTermination()

    published_df = output_topic.read(spark, PUBLISHED_SCHEMA)
    assert to_sorted_rows(published_df, "seq", "snapshot_id", "record_no") == [
        (1, 1, 1),
        (2, 1, 3),
        (3, 2, 1),
        (4, 2, 3),
    ]
    with gzip.open(
        next((tmp_path / "published").glob("*/partition=*/*.json.gz")), "rt"
    ) as lines:
        payload = json.loads(json.loads(next(lines))["payload"])
    assert {
        "latitude",
        "longitude",
        "onGround",
    } <= payload.keys() and "location" not in payload


def test_interleaved_ingestion_jobs_do_not_lose_messages(spark, tmp_path):
    output_topic = FolderTopic(str(tmp_path / "published"), "json")
    for name in ("a1", "b1", "a2"):
        landing_dir = tmp_path / name[0]
        progress_store = Store(spark, str(tmp_path / f"progress-{name[0]}"))
        landing_dir.mkdir(exist_ok=True)
        (landing_dir / name).write_text(make_snapshot_body([make_report(0, name)]))
        start_ingestion(
            stream_polls(spark, str(landing_dir), "json"),
            [ALPINE_BOX],
            output_topic,
            progress_store,
        ).awaitTermination()
    assert to_sorted_rows(output_topic.read(spark), "seq", "message_key") == [
        (1, "a1"),
        (2, "b1"),
        (3, "a2"),
    ]


def test_missing_input_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_dedupe_messages(spark, str(tmp_path))
