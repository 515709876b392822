"""Test that every congestion job branch is invariant to micro-batch boundaries and late data."""

import pytest
from pyspark.sql.functions import col, expr, isnull

from holdshort.plans.inputs import Inputs
from holdshort.sinks.store import Store
from holdshort.sinks.tables import HISTORY, HOLDING, INBOUND, METRICS, import_rows
from holdshort.sources.topics import FolderTopic
from holdshort.streaming import aircraft, detectors, windows
from holdshort.streaming.job import CongestionJob
from tests.compare import assert_same_rows, run_statement

NUM_BATCHES = 4
TABLES = {
    "stream_airport_metrics": METRICS,
    "stream_congestion_history": HISTORY,
    "stream_inbound_aircraft": INBOUND,
    "stream_holding_aircraft": HOLDING,
    "stream_metadata_join": aircraft.IDENTIFIED_INBOUND,
    "stream_congestion_alerts": windows.CONGESTION_ALERTS,
    "stream_sliding_congestion": windows.SLIDING_METRICS,
    "stream_circling_alerts": detectors.CIRCLING_ALERTS,
    "stream_lost_contact": detectors.LOST_CONTACTS,
    "stream_hold_to_ground": detectors.HOLDING_WAITS,
}
# Sort orders for splitting messages into micro-batches: on time, up to ten minutes late, or random.
ARRIVAL_ORDERS = {
    "on time": "ts, seq",
    "delayed": "unix_seconds(ts) + pmod(hash(seq), 600), seq",
    "shuffled": "hash(seq), seq",
}
FEEDS = [("generated", order) for order in ARRIVAL_ORDERS] + [
    ("odd", "on time"),
    ("odd", "delayed"),
]


@pytest.fixture(scope="module", params=FEEDS, ids=" ".join)
def finished_run(request, spark, folders, tmp_path_factory):
    """Process the whole feed, restarting the job halfway, and return the data directory and store."""
    dataset, order = request.param
    inputs = Inputs(spark, str(folders[dataset]))
    job_dir = tmp_path_factory.mktemp("job")
    topic = FolderTopic(str(job_dir / "topic"), files_per_batch=1)
    store = Store(spark, str(job_dir / "store"))
    for table, name in (
        (METRICS, "stored_metrics"),
        (HISTORY, "stored_history"),
        (INBOUND, "stored_inbound"),
    ):
        import_rows(store, table, inputs.table(name))
    aircraft.import_holding(store, inputs.table("stored_holding"))
    branches = [
        windows.METRICS_BRANCH.then(windows.HISTORY_STEP)
        .then(windows.ALERTS_STEP)
        .then(windows.build_sliding_score_step()),
        aircraft.INBOUND_BRANCH,
        aircraft.HOLDING_BRANCH,
        aircraft.build_inbound_enrichment_branch(inputs.table("aircraft_metadata")),
        detectors.CIRCLING_BRANCH,
        detectors.LOST_CONTACT_BRANCH,
        detectors.HOLDING_WAIT_BRANCH,
    ]
    batch_expr = expr(f"ntile({NUM_BATCHES}) OVER (ORDER BY {ARRIVAL_ORDERS[order]})")
    feed_df = inputs.table("state_vectors").withColumn("batch", batch_expr)
    CongestionJob(topic, store, inputs.airports, branches=branches).prepare()
    for batch in range(1, NUM_BATCHES + 1):
        topic.publish(
            feed_df.filter(col("batch") == batch).drop("batch"), f"batch-{batch}"
        )
        if batch % 2 == 0:
            store = CongestionJob(
                topic, Store(spark, store.path), inputs.airports, branches=branches
            ).run()
    assert store.notes["congestion-1.last_batch"] == NUM_BATCHES - 1
    return folders[dataset], store


@pytest.mark.parametrize("name", TABLES)
def test_streaming_output_matches_batch_query(finished_run, name):
    data_dir, store = finished_run
    expected = run_statement(name, data_dir)
    actual_df = store.read(TABLES[name])
    if TABLES[name] is HISTORY:
        actual_df = actual_df.withColumn("is_new", isnull("history_id"))
    assert_same_rows(actual_df.select(*expected.column_names), expected)
