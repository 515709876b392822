"""Airport congestion analytics: run a job or a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from holdshort.functions.geo import BoundingBox
from holdshort.functions.times import HOUR
from holdshort.operators.scoring import window_metrics
from holdshort.plans.catalog import all_queries
from holdshort.plans.dashboard.refresh import refresh, summarize
from holdshort.plans.fleet import register
from holdshort.plans.inputs import Inputs
from holdshort.plans.upkeep import database as database_upkeep
from holdshort.plans.upkeep import details, metrics
from holdshort.session import build_session
from holdshort.settings import DEFAULTS, Settings, Weights
from holdshort.sinks.database import CREDENTIAL_VARIABLES, Database
from holdshort.sinks.published import RELATIONS, as_published
from holdshort.sinks.store import KEPT_VERSIONS, Store
from holdshort.sinks.tables import (
    AIRPORTS,
    HISTORY,
    METADATA,
    METRICS,
    RESULT_TABLES,
    init_store,
)
from holdshort.sources import registry
from holdshort.sources.alpine import ALPINE_BOX, seed_airports
from holdshort.sources.datasets import SCHEMAS
from holdshort.sources.snapshots import stream_polls
from holdshort.sources.topics import FolderTopic, KafkaTopic, RecordFolder, Topic
from holdshort.streaming import detectors, windows
from holdshort.streaming.ingest import start_ingestion
from holdshort.streaming.job import MAIN_BRANCHES, CongestionJob
from holdshort.streaming.mirror import build_mirrored_branches, prepare_mirror
from holdshort.streaming.system import process_backlog
from holdshort.workspace import short_lived

_POST_METRICS_STEPS = {
    "alerts": windows.ALERTS_STEP,
    "sliding": windows.build_sliding_score_step(),
}
_CREDENTIALS_HELP = (
    f"credentials are read from {' and '.join(CREDENTIAL_VARIABLES.values())}"
)
_DETECTORS = {
    "circling": detectors.CIRCLING_BRANCH,
    "lost-contact": detectors.LOST_CONTACT_BRANCH,
    "holding-waits": detectors.HOLDING_WAIT_BRANCH,
}


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store and seed its airports; safe to repeat."""
    seed = (
        spark.read.schema(SCHEMAS["airports"]).parquet(args.airports)
        if args.airports
        else seed_airports(spark)
    )
    init_store(Store(spark, args.store), seed)


def load_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new aircraft of tab-separated register files to the lookup table."""
    register.load_register(
        Store(spark, args.store), registry.read_files(spark, args.register)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the records of landed snapshots as position messages."""
    boxes = args.box or [ALPINE_BOX]
    progress = Store(spark, args.progress)
    polls = stream_polls(spark, args.snapshots, args.snapshot_format)
    start_ingestion(
        polls, boxes, _build_topic(args), progress, args.every_seconds
    ).awaitTermination()


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream position messages into the metrics, history, inbound and holding tables."""
    _build_job(spark, args).start(args.rewind, args.every_seconds).awaitTermination()


def ingest_and_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take all snapshots that have landed since the last call through the topic into the tables."""
    process_backlog(
        stream_polls(spark, args.snapshots, args.snapshot_format),
        args.box or [ALPINE_BOX],
        _build_job(spark, args),
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the seven dashboard panels from one state of the store."""
    store = Store(spark, args.store)
    output = Store(spark, args.output)
    now = args.now or datetime.now(UTC)
    summarize(
        refresh(
            store,
            store.read(AIRPORTS),
            store.read(METADATA),
            output,
            now,
            args.range_minutes,
        )
    ).show()


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the metrics of some days with those scored from the archive."""
    store = Store(spark, args.store)
    records = spark.read.schema(SCHEMAS["position_reports"]).parquet(args.archive)
    metrics.backfill(
        store,
        records,
        store.read(AIRPORTS),
        _build_settings(args),
        args.first_day,
        args.last_day,
    )
    if database := _build_mirror_database(store, args):
        days = metrics.day_range(args.first_day, args.last_day)
        backfilled = as_published(store.read(METRICS, *days))
        database.replace(
            RELATIONS[METRICS], backfilled, database.during(METRICS.time, *days)
        )


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop the aircraft that no board can show any more."""
    store = Store(spark, args.store)
    details.purge_stale(store, args.now)
    if database := _build_mirror_database(store, args):
        database_upkeep.purge_stale(database, args.now)


def unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a store that no recent state needs; with the jobs stopped they can be deleted."""
    for folder in Store(spark, args.store).release_space(args.kept_versions):
        print(folder)


def repair_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the history with the metrics."""
    store = Store(spark, args.store)
    with store.transaction():
        metrics.write_repaired_history(store, store.read(HISTORY), store.read(METRICS))
    if database := _build_mirror_database(store, args):
        database_upkeep.repair_history(database)


def maintain_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the metrics, repair the history and purge stale aircraft in a database that mirrors no store."""
    inputs = Inputs(spark, args.data)
    refusals = Store(spark, args.refusals)
    database = Database.from_environment(spark, args.jdbc_url)
    if args.load:
        stored = (
            inputs.table(f"stored_{name}")
            for name in ("metrics", "history", "inbound", "holding")
        )
        database_upkeep.load_tables(
            database, inputs.airports, dict(zip(RESULT_TABLES, stored)), refusals
        )
    database_upkeep.run_upkeep(database, window_metrics(inputs.observations), refusals)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    result = args.query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The command line; each command is one of the functions above."""
    parser = argparse.ArgumentParser(prog="holdshort", description=__doc__)
    parser.add_argument(
        "--log-level",
        default="INFO",
        type=str.upper,
        help="of this library's own messages",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: Callable) -> Callable:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for add_to in shared:
            add_to(options)
        return options.add_argument

    option = command(init, _store_option)
    option("--airports", help="Parquet list of airports (default: the Alpine ones)")

    option = command(load_register, _store_option)
    option("--register", required=True, help="a register file, or a folder of them")

    option = command(ingest, _snapshot_options, _topic_options, _interval_option)
    option("--progress", required=True, help="folder for the job's own progress")

    option = command(score, _job_options, _interval_option)
    option(
        "--rewind",
        action="store_true",
        help="read the topic again from its earliest message",
    )

    command(ingest_and_score, _snapshot_options, _job_options)

    option = command(dashboard, _store_option)
    option("--output", required=True, help="store for the panel tables")
    option(
        "--now", type=_instant, help="the present as an ISO time (default: the clock)"
    )
    option(
        "--range-minutes",
        type=_minutes,
        default=HOUR,
        help="reach of the time series (default: 60)",
    )

    option = command(backfill, _store_option, _scoring_options, _mirror_option)
    option("--archive", required=True, help="Parquet table of position reports")
    option(
        "--first-day", type=date.fromisoformat, help="default: the start of the archive"
    )
    option(
        "--last-day", type=date.fromisoformat, help="default: the end of the archive"
    )

    option = command(purge, _store_option, _mirror_option)
    option(
        "--now",
        type=_instant,
        help="the present as an ISO time (default: the newest row)",
    )

    option = command(unused_folders, _store_option)
    option(
        "--kept-versions",
        type=int,
        default=KEPT_VERSIONS,
        help="earlier states that readers may still use",
    )

    option = command(maintain_database)
    option("--jdbc-url", required=True, help=f"the database; {_CREDENTIALS_HELP}")
    option("--data", required=True, help="folder of the airports and the archive")
    option(
        "--refusals", required=True, help="store for the rows that the database refuses"
    )
    option(
        "--load",
        action="store_true",
        help="first create the tables from the folder's stored ones",
    )

    command(repair_history, _store_option, _mirror_option)
    command(query, _query_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default the process's own."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdshort").setLevel(args.log_level)
    spark = build_session()
    with short_lived(spark):
        args.run(spark, args)


def _store_option(options: argparse.ArgumentParser) -> None:
    options.add_argument("--store", required=True, help="folder of the result tables")


def _mirror_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--jdbc-url", help=f"a database that mirrors the store; {_CREDENTIALS_HELP}"
    )


def _interval_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every-seconds",
        type=_seconds,
        help="keep running (default: stop when caught up)",
    )


def _snapshot_options(options: argparse.ArgumentParser) -> None:
    option = options.add_argument
    option("--snapshots", required=True, help="folder in which polls land")
    option(
        "--snapshot-format",
        choices=["parquet", "json"],
        default="parquet",
        help="a table, or a file per answer",
    )
    option(
        "--box",
        action="append",
        type=BoundingBox.parse,
        help="'south north west east' (default: the Alps)",
    )


def _topic_options(options: argparse.ArgumentParser) -> None:
    option = options.add_argument
    option(
        "--topic", required=True, help="a folder, or with --kafka the name of a topic"
    )
    option(
        "--topic-format",
        choices=["json", "parquet", "records"],
        default="json",
        help="of a folder's files",
    )
    option("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")


def _job_options(options: argparse.ArgumentParser) -> None:
    for add_to in (_store_option, _topic_options, _scoring_options, _mirror_option):
        add_to(options)
    option = options.add_argument
    option("--wall-clock", action="store_true", help="time messages by the job's clock")
    option(
        "--max-lateness-minutes",
        type=_minutes,
        help="set later messages aside and drop older state",
    )
    option(
        "--also",
        nargs="+",
        default=[],
        choices=[*_POST_METRICS_STEPS, *_DETECTORS],
        help="further tables to keep",
    )


def _scoring_options(options: argparse.ArgumentParser) -> None:
    weights = ("INBOUND", "OUTBOUND", "HOLDING", "RUNWAY", "AIRCRAFT")
    options.add_argument(
        "--window-minutes", type=_minutes, default=DEFAULTS.window, help="default: 1"
    )
    options.add_argument(
        "--radius-km", type=float, default=DEFAULTS.radius_km, help="default: 50"
    )
    options.add_argument(
        "--weights",
        type=float,
        nargs=5,
        default=[],
        metavar=weights,
        help="points per aircraft",
    )


def _query_options(options: argparse.ArgumentParser) -> None:
    names = options.add_subparsers(required=True, metavar="name")
    for name, function in sorted(all_queries().items()):
        purpose = inspect.getdoc(function)
        named = names.add_parser(
            name, help=purpose.splitlines()[0], description=purpose
        )
        named.set_defaults(query=function)
        named.add_argument("--data", required=True, help="folder of the input tables")
        named.add_argument(
            "--output", help="new folder for the result (default: show its first rows)"
        )


def _build_job(spark: SparkSession, args: argparse.Namespace) -> CongestionJob:
    store = Store(spark, args.store)
    database = _build_mirror_database(store, args)
    scoring, *others = build_mirrored_branches(database) if database else MAIN_BRANCHES
    for name in dict.fromkeys(args.also):
        if name in _POST_METRICS_STEPS:
            scoring = scoring.then(_POST_METRICS_STEPS[name])
        else:
            others.append(_DETECTORS[name])
    return CongestionJob(
        source=_build_topic(args),
        output=store,
        airports=store.read(AIRPORTS),
        settings=_build_settings(args),
        branches=[scoring, *others],
        wall_clock=args.wall_clock,
        max_lateness=args.max_lateness_minutes,
    )


def _build_mirror_database(store: Store, args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    database = Database.from_environment(store.spark, args.jdbc_url)
    prepare_mirror(store, database)
    return database


def _build_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic)
    return (
        RecordFolder(args.topic)
        if args.topic_format == "records"
        else FolderTopic(args.topic, args.topic_format)
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        radius_km=args.radius_km,
        window=args.window_minutes,
        weights=Weights(*args.weights),
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
