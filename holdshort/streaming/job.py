"""Streaming congestion job that builds the metrics, history, inbound and holding tables from position messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    percentile_approx,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.times import DAY, from_micros
from holdshort.operators.constraints import ColumnConstraints
from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.observations import enrich_with_reject_reason
from holdshort.operators.ordering import time_range
from holdshort.operators.spatial import AirportIndex
from holdshort.parallel import run_concurrently, spread
from holdshort.settings import DEFAULTS, Settings
from holdshort.sinks.store import Store, Table
from holdshort.sinks.tables import AIRCRAFT_RULES
from holdshort.sources.messages import decode
from holdshort.sources.topics import Topic
from holdshort.streaming.aircraft import HOLDING_BRANCH, INBOUND_BRANCH
from holdshort.streaming.branch import Batch, Branch
from holdshort.streaming.windows import HISTORY_STEP, METRICS_BRANCH
from holdshort.streaming.writers import write_to_store
from holdshort.workspace import materialize

log = logging.getLogger(__name__)

MAIN_BRANCHES = (METRICS_BRANCH.then(HISTORY_STEP), INBOUND_BRANCH, HOLDING_BRANCH)

# Invalid messages and observations that violate table constraints, keyed by seq so replays add no duplicates.
QUARANTINE = Table(
    "set_aside",
    """seq bigint, ts timestamp, topic_partition int, reason string, payload string, icao24 string,
    callsign string, airport_icao string""",
    key=("seq",),
    time="ts",
)
# Observations at a known airport that meet these constraints yield windows that meet the metrics table's constraints.
_SCORING_RULES = ColumnConstraints(required=("airport_icao", "ts"), max_lengths={})
_CURRENT_PASS_KEY = "congestion.pass"
_HORIZON_KEY = "congestion.horizon"


@dataclass(frozen=True)
class CongestionJob:
    """Parses and enriches each message once, then fans each micro-batch out to the branches that write the store.

    All tables are updated in a single commit per batch, so they are always mutually consistent.

    Attributes:
        airports: The known airports; those with a ``tracked_ordinal`` are scored.
        wall_clock: Use processing time (the micro-batch start) instead of the message's ``ts``. No message
            is ever late in this mode, but any backlog is assigned to the current window.
        max_lateness: Allowed lateness, unbounded by default. If set, observations that lag the current event
            time by more than this are quarantined and expired state is evicted. The current event time is the
            median of each aircraft's latest timestamp in an earlier batch, so one faulty clock cannot advance it.
    """

    source: Topic
    output: Store
    airports: DataFrame
    settings: Settings = DEFAULTS
    branches: Sequence[Branch] = MAIN_BRANCHES
    wall_clock: bool = False
    max_lateness: timedelta | None = None

    @property
    def has_started(self) -> bool:
        """Whether the store has a saved topic position."""
        return _CURRENT_PASS_KEY in self.output.notes

    def start(
        self, rewind: bool = False, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the job from its checkpoint, or from the end of the topic if there is none.

        ``rewind`` starts a new *pass* from the earliest retained message instead. Recomputed windows
        overwrite the stored ones, so use it to apply a new radius or new weights.
        """
        spark = self.output.spark
        run_pass = self.prepare(rewind)
        messages = self.source.stream(spark, after=run_pass["after"])
        if self.wall_clock:
            messages = messages.withColumn("ts", current_timestamp())
        index = AirportIndex.tracked(self.airports, self.settings.radius_km)
        apply = partial(
            self._apply,
            index,
            broadcast_if_small(self.airports.select("icao_code")),
            run_pass["number"],
        )
        return write_to_store(
            messages, self.output, f"congestion-{run_pass['number']}", apply, interval
        )

    def run(self, rewind: bool = False) -> Store:
        """Process all messages currently available in the topic and return the store."""
        self.start(rewind).awaitTermination()
        return self.output

    def prepare(self, rewind: bool = False) -> dict:
        """Create the tables and return the current pass, starting a new one if needed.

        A new pass is saved with its starting position before any message is read, so a restart does not
        skip messages that arrived in the meantime.
        """
        store = self.output
        window_seconds = self.settings.window.total_seconds()
        with store.transaction():
            store.create(
                QUARANTINE,
                *(
                    table
                    for branch in self.branches
                    for table in branch.results + branch.state
                ),
            )
            saved_pass = store.notes.get(_CURRENT_PASS_KEY)
            if saved_pass and not rewind:
                if saved_pass["window_seconds"] != window_seconds:
                    raise ValueError(
                        "the open windows have another length; rewind to change it"
                    )
                return saved_pass
            for branch in self.branches:
                store.clear(*branch.cleared_by_rewind)
            store.notes.pop(_HORIZON_KEY, None)
            store.notes[_CURRENT_PASS_KEY] = {
                "number": saved_pass["number"] + 1 if saved_pass else 1,
                "after": None if rewind else self.source.end(store.spark),
                "window_seconds": window_seconds,
            }
            return store.notes[_CURRENT_PASS_KEY]

    def _apply(
        self,
        index: AirportIndex,
        known_airports: DataFrame,
        pass_no: int,
        messages: DataFrame,
    ) -> None:
        store, reason = self.output, col("reason")
        enriched = enrich_with_reject_reason(
            decode(spread(messages, "seq")), index, self.settings.thresholds
        )
        # En-route traffic is neither scored nor quarantined. The rest is materialized once for all branches.
        flagged = _SCORING_RULES.check(
            enriched.filter(~reason.eqNullSafe("no_airport")), known_airports
        )
        flagged = flagged.withColumn("reason", coalesce(reason, "reject_reason")).drop(
            "reject_reason"
        )
        validated = materialize(AIRCRAFT_RULES.check(flagged))
        if cutoff := self._horizon():
            validated = validated.withColumn(
                "reason", coalesce(reason, when(col("ts") < cutoff, "too_late"))
            )
        observations = validated.filter(reason.isNull())
        writes = [partial(self._set_aside, validated)]
        if ts_range := time_range(observations):
            log.info("applying observations from %s to %s", *ts_range)
            batch = Batch(observations, *ts_range, self.settings, pass_no)
            writes += [partial(branch.apply, store, batch) for branch in self.branches]
        run_concurrently(store.spark, writes)
        if ts_range and self.max_lateness is not None:
            self._advance_horizon(observations)

    def _horizon(self) -> datetime | None:
        """Return the late-data cutoff. It still applies if ``max_lateness`` is removed, as older state was evicted."""
        saved_cutoff = self.output.notes.get(_HORIZON_KEY)
        return datetime.fromisoformat(saved_cutoff) if saved_cutoff else None

    def _advance_horizon(self, observations: DataFrame) -> None:
        last_seen = observations.groupBy("icao24").agg(
            unix_micros(F.max("ts")).alias("reached")
        )
        [(aircraft_count, median_micros)] = last_seen.agg(
            count("*"), percentile_approx("reached", 0.5)
        ).collect()
        if aircraft_count < 2:
            return
        candidate_cutoff = (
            min(from_micros(median_micros), datetime.now(UTC)) - self.max_lateness
        )
        cutoff = max(candidate_cutoff, self._horizon() or candidate_cutoff)
        self.output.notes[_HORIZON_KEY] = cutoff.isoformat()
        # Branches read state from shortly before their earliest observation; one day covers every lookback.
        evict_before = cutoff - self.settings.window - DAY
        for branch in self.branches:
            self.output.clear(*branch.state, before=evict_before)

    def _set_aside(self, validated: DataFrame) -> None:
        violation = when(col("is_inbound") | col("is_holding"), col("reject_reason"))
        rejected = validated.withColumn("reason", coalesce("reason", violation)).filter(
            col("reason").isNotNull()
        )
        self.output.upsert(QUARANTINE, rejected.dropDuplicates(["seq"]))
