"""Maintenance of the inbound and holding tables."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from holdshort.operators.joins import broadcast_if_small
from holdshort.operators.ordering import time_range
from holdshort.settings import DEFAULTS
from holdshort.sinks.store import Store
from holdshort.sinks.tables import DETAIL_RULES, HOLDING, INBOUND
from holdshort.streaming.aircraft import EPISODES

log = logging.getLogger(__name__)

TARGET_TABLES = {"inbound": INBOUND, "holding": HOLDING}


def route_and_validate(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per observation and matching ``target`` table, with ``reject_reason`` set on invalid rows."""
    targets = array_compact(
        array(*(when(col(f"is_{target}"), target) for target in TARGET_TABLES))
    )
    routed = observations.withColumn("target", explode(targets))
    return DETAIL_RULES.check(routed, broadcast_if_small(airports.select("icao_code")))


def purge_stale(
    store: Store, now: datetime | None = None, ttl: timedelta = DEFAULTS.holding_gap
) -> dict[str, int]:
    """Delete aircraft last seen more than ``ttl`` before ``now`` and return the deleted row count per table.

    The default retains every row that can still appear on a board or continue a holding episode. ``now``
    defaults to the latest timestamp across both tables. Use :meth:`Store.release_space` to reclaim storage.
    """
    deleted_counts = dict.fromkeys(TARGET_TABLES, 0)
    with store.transaction():
        if now := now or _get_latest_timestamp(store):
            for target, table in TARGET_TABLES.items():
                count_before = store.read(table).count()
                store.replace(table, store.read(table, since=now - ttl))
                deleted_counts[target] = count_before - store.read(table).count()
            if store.has(EPISODES):
                store.replace(EPISODES, store.read(EPISODES, since=now - ttl))
    log.info("purged stale aircraft: %s", deleted_counts)
    return deleted_counts


def _get_latest_timestamp(store: Store) -> datetime | None:
    inbound, holding = (
        store.read(table, store.newest_period(table)).select("last_seen")
        for table in TARGET_TABLES.values()
    )
    time_bounds = time_range(inbound.union(holding), "last_seen")
    return time_bounds and time_bounds[1]
