"""End-to-end CLI tests, from snapshot ingestion to dashboard query output."""

import pytest

from holdshort.cli import main
from holdshort.sinks.store import Store
from holdshort.sinks.tables import HISTORY, INBOUND, METRICS
from tests.builders import archive, at, make_report, make_snapshot_body
from tests.compare import to_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_ingests_and_scores_snapshots_in_one_command(spark, tmp_path, run):
    (tmp_path / "answer.json").write_text(make_snapshot_body([make_report(0)]))
    run("init --store @/store")
    for _ in range(2):
        run(
            "ingest-and-score --snapshots @/answer.json --snapshot-format json --store @/store "
            "--topic @/broker --topic-format records"
        )
    assert to_sorted_rows(
        Store(spark, str(tmp_path / "store")).read(HISTORY), "ts"
    ) == [(at(60),)]


def test_runs_query_by_name(spark, tmp_path, data_dir, run):
    run(f"query peak_hours --data {data_dir} --output @/peaks")
    assert "peak_start" in spark.read.parquet(str(tmp_path / "peaks")).columns
