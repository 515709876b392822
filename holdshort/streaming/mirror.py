"""Variants of the job's main branches that mirror their tables to a relational database."""

from collections.abc import Sequence
from threading import Lock

from holdshort.sinks import tables
from holdshort.sinks.database import Database
from holdshort.sinks.published import RELATIONS, as_published
from holdshort.sinks.store import Store, Table
from holdshort.streaming.aircraft import HOLDING_BRANCH, INBOUND_BRANCH
from holdshort.streaming.branch import Batch, Branch
from holdshort.streaming.windows import HISTORY_STEP, METRICS_BRANCH

# Branches run in parallel, and creating and dropping staging tables concurrently can deadlock the catalog.
_MERGE_LOCK = Lock()


def prepare_mirror(store: Store, database: Database) -> None:
    """Merge the airports and the aircraft registry into ``database``, and copy any missing result tables."""
    for table, relation in RELATIONS.items():
        if table not in tables.RESULT_TABLES or not database.has(relation):
            database.merge(relation, as_published(store.read(table)))


def build_mirrored_branches(database: Database) -> Sequence[Branch]:
    """Build metrics, inbound and holding branches that also merge their changes into a prepared ``database``.

    The database is written before the batch commits. A retried batch merges the same rows again.
    """
    metrics_branch = METRICS_BRANCH.then(_build_mirror_branch(database, tables.METRICS))
    return (
        metrics_branch.then(HISTORY_STEP).then(
            _build_mirror_branch(database, tables.HISTORY)
        ),
        INBOUND_BRANCH.then(_build_mirror_branch(database, tables.INBOUND)),
        HOLDING_BRANCH.then(_build_mirror_branch(database, tables.HOLDING)),
    )


def _build_mirror_branch(database: Database, table: Table) -> Branch:
    def merge_changes(store: Store, batch: Batch) -> None:
        changes = store.last_added(table)
        if table.newest_by:
            # Re-read the changed keys: a late row may be superseded by a newer stored row.
            changes = store.read(
                table, batch.earliest, matching=changes.select(*table.key)
            )
        with _MERGE_LOCK:
            database.merge(RELATIONS[table], as_published(changes))

    return Branch(merge_changes)
