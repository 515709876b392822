"""Parquet tables with atomic multi-table transactions.

Plain Parquet has no ``MERGE``, and overwriting files in place is neither atomic nor safe for
readers. Every write therefore goes to a new folder, and a commit publishes a small JSON manifest of the
active folders. Upserts are merge-on-read: only changed rows are written, and reads keep the latest row per key.

    <store>/_versions/0000000007.json
    <store>/<table>/<write>/period=2025-03-31T22/part-*.parquet
"""

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat, desc, lit, lpad, row_number
from pyspark.sql.types import StructType

from holdshort.files import HadoopDirectory
from holdshort.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_datetime,
    floor_time,
    period_of_day,
    utc_date,
)

# Once a partition has this many folders, its small folders are compacted before the next write.
MAX_FOLDERS_PER_PERIOD = 12
# Superseded folders are retained for this many commits so that in-flight reads can finish.
KEPT_VERSIONS = 240
# Partition for rows without a timestamp. It sorts after every date because these rows are treated as still open.
_OPEN_PARTITION = "open"


@dataclass(frozen=True)
class Table:
    """The schema, key and partitioning of a stored table.

    Attributes:
        key: Primary key columns. Without a key, rows are appended and never deduplicated.
        newest_by: Ordering columns for deduplication. The highest value per key wins; ties go to the later write.
        time: Timestamp column used to partition the table into periods of length ``period``.
        withdrawn_if: Boolean tombstone column, hidden from readers. When true, it marks the row's key as
            deleted. The key must determine the row's partition.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    time: str | None = None
    period: timedelta = DAY
    withdrawn_if: str | None = None


class Store:
    """A snapshot of the tables under one path, loaded on open and refreshed at the start of each transaction.

    Only one job may write at a time. Within a transaction, different tables may be written from different
    threads. ``notes`` holds small metadata values committed with the data, such as the last batch id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = HadoopDirectory(spark, path)
        self.path = self._root.path
        self._versions = HadoopDirectory(spark, f"{self.path}/_versions")
        self._in_transaction = False
        self._last_added: dict[str, list[str]] = {}
        # Paths created by this instance, mapped to the last version that used them. Only these are ever deleted.
        self._created: dict[str, int] = {}
        self._load()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the enclosed writes atomically; nested transactions join the outer one."""
        if self._in_transaction:
            yield
            return
        self._load()
        snapshot = copy.deepcopy((self._tables, self.notes))
        self._in_transaction = True
        try:
            yield
            if (self._tables, self.notes) != snapshot:
                self._commit()
        except BaseException:
            self._tables, self.notes = snapshot
            raise
        finally:
            self._in_transaction = False

    def create(self, *tables: Table) -> None:
        """Create tables if they do not exist. An existing table must have the same schema."""
        with self.transaction():
            for table in tables:
                schema = " ".join(table.schema.split())
                entry = self._tables.setdefault(
                    table.name, {"schema": schema, "writes": 0, "periods": {}}
                )
                if entry["schema"] != schema:
                    raise ValueError(
                        f"table {table.name} exists with another schema: {entry['schema']}"
                    )

    def schema(self, name: str) -> str:
        """Return the schema the table was created with."""
        return self._tables[name]["schema"]

    def read(
        self,
        table: Table,
        since: datetime | None = None,
        until: datetime | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows in ``[since, until)``, pruning other partitions before listing files.

        ``matching`` holds values for a subset of the key columns and filters the read with a semi join.
        """
        periods = self._periods(table, since, until)
        df = self._current(
            table,
            self._folders(table, periods),
            _in_time_range(table, since, until),
            matching,
        )
        return _drop_tombstones(table, df).drop(
            "_write", *filter(None, [table.withdrawn_if])
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._tables

    def newest_period(self, table: Table) -> datetime | None:
        """Return the start of the latest non-empty time partition, or None if there is none."""
        dated_periods = [
            period for period in self._periods(table) if period != _OPEN_PARTITION
        ]
        return (
            datetime.fromisoformat(max(dated_periods)).replace(tzinfo=UTC)
            if dated_periods
            else None
        )

    def last_added(self, table: Table) -> DataFrame:
        """Read back the rows from this instance's last append or upsert to avoid recomputing them."""
        return self._scan(table, self._last_added.get(table.name, [])).drop("_write")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. If the table has a key, the appended keys must not already exist."""
        with self.transaction():
            for folders in list(self._entry(table)["periods"].values()):
                if len(folders) >= MAX_FOLDERS_PER_PERIOD:
                    self._merge_small_folders(table, folders)
            self._last_added[table.name] = self._write(table, self._stamped(table, df))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or update rows by key. Keys must be unique within ``df``."""
        with self.transaction():
            self._entry(table)["upserted"] = True
            self.append(table, df)

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> None:
        """Insert rows whose key does not exist yet. Only ``[since, until)`` is checked, so it must cover ``df``."""
        with self.transaction():
            self.append(
                table,
                df.join(self.read(table, since, until), list(table.key), "left_anti"),
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> None:
        """Overwrite a time range with ``df``. The range defaults to the whole table."""
        with self.transaction():
            periods = self._periods(table, since, until)
            in_range = _in_time_range(table, since, until)
            retained = self._current(table, self._folders(table, periods), ~in_range)
            self._unlist(table, periods)
            self._write(
                table, retained.unionByName(self._stamped(table, df).filter(in_range))
            )

    def clear(self, *tables: Table, before: datetime | None = None) -> None:
        """Truncate tables, or drop only the partitions that end by ``before``. This is a metadata-only operation."""
        with self.transaction():
            for table in tables:
                self._unlist(
                    table,
                    self._periods(
                        table, until=before and floor_datetime(before, table.period)
                    ),
                )

    def release_space(self, kept_versions: int = KEPT_VERSIONS) -> list[str]:
        """Expire all but the last ``kept_versions`` previous snapshots; readers of an expired snapshot will fail.

        Folders referenced only by expired snapshots are deleted if this instance wrote them. Unreferenced
        folders from earlier runs are returned instead, for the operator to delete.
        """
        with self.transaction():
            self._remove_superseded(kept_versions)
            manifests = map(
                self._versions.read_text, self._versions.names()[-1 - kept_versions :]
            )
            live_dirs = set().union(
                *(
                    _collect_write_dirs(json.loads(manifest)["tables"])
                    for manifest in manifests
                )
            )
            existing_dirs = (
                f"{table}/{write_id}"
                for table in self._tables
                for write_id in self._root.names(table)
            )
            return [
                f"{self.path}/{write_dir}"
                for write_dir in existing_dirs
                if write_dir not in live_dirs
            ]

    def _entry(self, table: Table) -> dict:
        if table.name not in self._tables:
            raise LookupError(f"{self.path} has no table {table.name}")
        return self._tables[table.name]

    def _periods(
        self, table: Table, since: datetime | None = None, until: datetime | None = None
    ) -> list[str]:
        def to_period(timestamp: datetime) -> str:
            return floor_datetime(timestamp.astimezone(UTC), table.period).isoformat()[
                :13
            ]

        first = to_period(since) if since else ""
        last = to_period(until - MICROSECOND) if until else _OPEN_PARTITION
        return [
            period
            for period in self._entry(table)["periods"]
            if first <= period <= last
        ]

    def _folders(self, table: Table, periods: list[str]) -> list[str]:
        return [
            folder
            for period in periods
            for folder in self._entry(table)["periods"][period]
        ]

    def _current(
        self,
        table: Table,
        folders: list[str],
        predicate: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read and filter the given folders, deduplicating upserted rows to the latest per key."""
        entry = self._entry(table)
        df = self._scan(table, folders)
        if predicate is not None:
            df = df.filter(predicate)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        if not entry.get("upserted") or len(set(map(_get_write_dir, folders))) < 2:
            return df
        # Each key has at most one row per write, so window partitions stay small.
        window_spec = Window.partitionBy(*table.key).orderBy(
            *map(desc, (*table.newest_by, "_write"))
        )
        return (
            df.withColumn("_age", row_number().over(window_spec))
            .filter("_age = 1")
            .drop("_age")
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self.spark.read.schema(f"{table.schema}, _write bigint").parquet(*paths)
        return df if folders else df.limit(0)

    def _stamped(self, table: Table, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and add the next write sequence number."""
        entry = self._entry(table)
        entry["writes"] += 1
        fields = StructType.fromDDL(table.schema)
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in fields
        ]
        return df.selectExpr(*casts, f"{entry['writes']}L AS _write")

    def _unlist(self, table: Table, periods: list[str]) -> None:
        for period in periods:
            del self._entry(table)["periods"][period]

    def _merge_small_folders(self, table: Table, folders: list[str]) -> None:
        """Compact a partition's folders, skipping those larger than all smaller folders combined.

        Each compaction thus at least doubles the size of a row's folder, so batches rarely rewrite old rows.
        """
        sizes = {folder: self._root.size(folder) for folder in folders}
        small_folders = sorted(folders, key=sizes.get)
        while len(small_folders) > 2 and sizes[small_folders[-1]] > sum(
            map(sizes.get, small_folders[:-1])
        ):
            small_folders.pop()
        folders[:] = [folder for folder in folders if folder not in small_folders]
        merged = self._current(table, small_folders)
        # Range partitioning gives each file a narrow time range, so later reads can skip most files.
        range_cols = [column for column in (table.time, *table.key, "_write") if column]
        self._write(
            table,
            (merged if folders else _drop_tombstones(table, merged)).repartitionByRange(
                *range_cols
            ),
            gather=False,
        )

    def _write(self, table: Table, df: DataFrame, gather: bool = True) -> list[str]:
        """Write and register one folder per partition. ``gather`` rebalances to avoid a file per task and partition."""
        write_dir = f"{table.name}/{uuid.uuid4().hex[:16]}"
        with_period = df.withColumn("period", _partition_label(table))
        if gather and table.time:
            with_period = with_period.hint("rebalance", "period")
        with_period.write.partitionBy("period").parquet(f"{self.path}/{write_dir}")
        folders = []
        for name in self._root.names(write_dir):
            folders.append(f"{write_dir}/{name}")
            self._entry(table)["periods"].setdefault(
                name.removeprefix("period="), []
            ).append(folders[-1])
        self._created[write_dir] = self._version
        return folders

    def _load(self) -> None:
        manifest_names = self._versions.names()
        manifest = (
            json.loads(self._versions.read_text(manifest_names[-1]))
            if manifest_names
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def _commit(self) -> None:
        version = self._version + 1
        name = f"{version:010d}.json"
        manifest = {"version": version, "tables": self._tables, "notes": self.notes}
        self._versions.publish_text(name, json.dumps(manifest))
        self._version = self._created[f"_versions/{name}"] = version
        self._remove_superseded(KEPT_VERSIONS)

    def _remove_superseded(self, kept_versions: int) -> None:
        live_dirs = _collect_write_dirs(self._tables)
        for name, last_used_version in list(self._created.items()):
            if name in live_dirs:
                self._created[name] = self._version
            elif self._version - last_used_version > kept_versions:
                self._root.remove(name)
                del self._created[name]


def _get_write_dir(folder: str) -> str:
    return folder.rpartition("/")[0]


def _collect_write_dirs(tables: dict[str, dict]) -> set[str]:
    partition_folders = (
        folders for entry in tables.values() for folders in entry["periods"].values()
    )
    return {
        _get_write_dir(folder) for folders in partition_folders for folder in folders
    }


def _drop_tombstones(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(~col(table.withdrawn_if)) if table.withdrawn_if else df


def _partition_label(table: Table) -> Column:
    if table.time is None:
        return lit(_OPEN_PARTITION)
    start = floor_time(table.time, table.period)
    hour = lpad(period_of_day(start, HOUR).cast("string"), 2, "0")
    return coalesce(
        concat(utc_date(start).cast("string"), lit("T"), hour), lit(_OPEN_PARTITION)
    )


def _in_time_range(
    table: Table, since: datetime | None, until: datetime | None
) -> Column:
    in_range = lit(True)
    if since:
        in_range &= col(table.time).isNull() | (col(table.time) >= since)
    if until:
        in_range &= col(table.time).isNotNull() & (col(table.time) < until)
    return in_range
