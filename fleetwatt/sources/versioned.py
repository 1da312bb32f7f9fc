"""Versioned tables with atomic, crash-safe replacement of date partitions.

Overwriting a partition in place deletes the old files before the new ones exist, so an interruption
loses readings. Here every change is an ordinary Spark write to a new folder, and takes effect when
a small commit file references that folder for the dates it replaces::

    <table>/write=<id>/event_date=2024-03-01/part-....parquet
    <table>/_commits/0000000007.json

Each table supports a single writer. Superseded folders are retained for readers still using them.
With ``spark.fleetwatt.retainedVersions`` set, a writer deletes its own superseded folders after
that many further commits. It never deletes folders from earlier runs.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnull,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetwatt.errors import MissingInputError
from fleetwatt.schemas import KEY
from fleetwatt.sources import files
from fleetwatt.sources.lake import JSON_OPTIONS, Lake
from fleetwatt.sources.shards import (
    DATE,
    SHARD,
    count_rows_by_date,
    repartition_by_shard,
)

RETENTION_SETTING = "spark.fleetwatt.retainedVersions"
# Broadcast up to this many changed keys to avoid shuffling the unchanged rows.
MAX_BROADCAST_KEYS = 500_000
# Pre-aggregate before the shuffle if a date's duplicates outnumber distinct rows by more than this.
MAX_SHUFFLED_COPIES = 100_000

_WHOLE_TABLE = "*"
_WRITE_OPTIONS = {"json": JSON_OPTIONS, "parquet": {"compression": "zstd"}}


@dataclass(frozen=True)
class _Commit:
    number: int
    position: int | None
    schema: dict
    folders: dict[str, str]


class VersionedTable:
    """A lake table updated through commits, partitioned by ``event_date`` if it has that column.

    A change may carry a ``position``, such as a micro-batch id or a feed offset. It is stored with
    the commit, and a change at or before the stored position is skipped. This makes reruns
    idempotent even when the change itself is not.
    """

    def __init__(self, lake: Lake, name: str, file_format: str = "parquet"):
        self.spark = lake.spark
        self.path = lake.path(name)
        self.file_format = file_format
        self._known: _Commit | None = None
        # Maps each folder this writer created to the last commit that referenced it.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit() is not None

    def position(self) -> int | None:
        """Return the last committed position, if any."""
        commit = self._last_commit()
        return commit.position if commit else None

    def dates(self) -> set[date]:
        """Return the partition dates that contain rows."""
        commit = self._last_commit()
        partitions = commit.folders if commit else ()
        return {date.fromisoformat(day) for day in partitions if day != _WHOLE_TABLE}

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by date. Later commits don't affect it."""
        commit = self._last_commit()
        if commit is None:
            raise MissingInputError(f"Nothing has been stored in {self.path} yet")
        schema = StructType.fromJson(commit.schema)
        partitions = (
            commit.folders.keys()
            if dates is None
            else commit.folders.keys() & map(str, dates)
        )
        if not partitions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self.file_format).option("basePath", self.path)
        folders = [
            files.join(self.path, commit.folders[day]) for day in sorted(partitions)
        ]
        return reader.schema(schema).load(folders).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        dates: Collection[date] | None = None,
        position: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``.

        Rows are first rebalanced by date to produce evenly sized files. Pass ``rebalance=False`` to
        skip that shuffle for rows read directly from another versioned table.
        """
        previous = self._last_commit()
        if position is None:
            position = previous.position if previous else None
        elif (
            previous and previous.position is not None and position <= previous.position
        ):
            return
        if rebalance and DATE in df.columns:
            df = df.hint("rebalance", DATE)
        folders = self._write(df)
        self._own_folders |= dict.fromkeys(folders.values(), 0)
        if dates is not None:
            replaced_dates = set(map(str, dates))
            if unexpected_dates := sorted(folders.keys() - replaced_dates):
                raise ValueError(
                    f"Rows lie outside the dates being replaced: {unexpected_dates}"
                )
            if previous:
                folders |= {
                    day: folder
                    for day, folder in previous.folders.items()
                    if day not in replaced_dates
                }
        commit = _Commit(
            previous.number + 1 if previous else 1,
            position,
            df.schema.jsonValue(),
            folders,
        )
        commit_json = json.dumps(asdict(commit))
        files.create_atomically(
            self.spark, self._commit_file(commit.number), commit_json
        )
        self._known = commit
        self._expire_own_folders(commit)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        position: int | None = None,
        keys: Sequence[str] = KEY,
    ) -> set[date]:
        """Merge changes into the affected date partitions and return those dates.

        ``combine`` receives the union of changes and existing rows, and reduces them to the final
        rows for each key. The ``keys`` must be non-null. Its input includes ``SHARD``: if it also
        groups by and retains that column, the merge takes a single shuffle. On dates with few
        changes, only the changed keys are combined and other rows are copied without a shuffle.
        """
        # Rows with the same key but different non-null columns are not duplicates.
        distinct_count = approx_count_distinct(
            xxhash64(*keys, *map(isnull, changes.columns))
        )
        date_stats = changes.groupBy(DATE).agg(F.count("*"), distinct_count).collect()
        row_counts = {day: row_count for day, row_count, _ in date_stats}
        broadcast_dates, shuffle_dates = self._stored_dates(row_counts)
        df = changes
        if any(
            row_count - 2 * key_count > MAX_SHUFFLED_COPIES
            for _, row_count, key_count in date_stats
        ):
            df = combine(changes.withColumn(SHARD, lit(0))).drop(SHARD)
        if broadcast_dates:
            matched_df = self.read(broadcast_dates).join(
                _broadcast_changed_keys(changes, keys, broadcast_dates),
                list(keys),
                "semi",
            )
            df = df.unionByName(matched_df)
        if shuffle_dates:
            existing_df = self.read(shuffle_dates)
            df = df.unionByName(existing_df)
            row_counts = Counter(row_counts) + Counter(count_rows_by_date(existing_df))
        df = combine(repartition_by_shard(df, row_counts, keys))
        df = df.drop(SHARD) if SHARD in df.columns else df.hint("rebalance", DATE)
        df = self._with_unchanged(df, changes, keys, broadcast_dates)
        self.replace(df, row_counts, position, rebalance=False)
        return set(row_counts)

    def upsert(
        self, changes: DataFrame, delete_where: Column, position: int | None = None
    ) -> None:
        """Upsert by asset and timestamp, treating changes matching ``delete_where`` as deletes."""
        row_counts = count_rows_by_date(changes)
        broadcast_dates, shuffle_dates = self._stored_dates(row_counts)
        df = changes.where(~delete_where)
        if shuffle_dates:
            changed_df = changes.where(col(DATE).isin(shuffle_dates))
            df = df.unionByName(self.read(shuffle_dates).join(changed_df, KEY, "anti"))
        df = self._with_unchanged(
            df.hint("rebalance", DATE), changes, KEY, broadcast_dates
        )
        self.replace(df, row_counts, position, rebalance=False)

    def superseded_folders(self) -> list[str]:
        """List folders the last commit doesn't reference. Delete only while no writer is active."""
        commit = self._last_commit()
        active_folders = set(commit.folders.values()) if commit else set()
        folders = []
        for write_dir in files.list_names(self.spark, self.path, prefix="write="):
            partitions = files.list_names(
                self.spark, files.join(self.path, write_dir), prefix=f"{DATE}="
            )
            folders += [f"{write_dir}/{partition}" for partition in partitions] or [
                write_dir
            ]
        return sorted(
            files.join(self.path, folder) for folder in set(folders) - active_folders
        )

    def _stored_dates(
        self, change_counts: dict[date, int]
    ) -> tuple[set[date], set[date]]:
        """Split existing dates with changes into those whose keys fit one broadcast and the rest."""
        sorted_counts = sorted(
            (change_counts[day], day) for day in self.dates() & set(change_counts)
        )
        running_totals = accumulate(count for count, _ in sorted_counts)
        broadcast_dates = {
            day
            for (_, day), total in zip(sorted_counts, running_totals)
            if total <= MAX_BROADCAST_KEYS
        }
        return broadcast_dates, {day for _, day in sorted_counts} - broadcast_dates

    def _with_unchanged(
        self,
        df: DataFrame,
        changes: DataFrame,
        keys: Sequence[str],
        broadcast_dates: set[date],
    ) -> DataFrame:
        if not broadcast_dates:
            return df
        changed_keys = _broadcast_changed_keys(changes, keys, broadcast_dates)
        return df.unionByName(
            self.read(broadcast_dates).join(changed_keys, list(keys), "anti")
        )

    def _expire_own_folders(self, commit: _Commit) -> None:
        retained_versions = self.spark.conf.get(RETENTION_SETTING, None)
        active_folders = set(commit.folders.values())
        for folder, last_referenced in list(self._own_folders.items()):
            if folder in active_folders:
                self._own_folders[folder] = commit.number
            elif retained_versions is None:
                del self._own_folders[folder]
            elif commit.number - last_referenced > int(retained_versions):
                file_system, path = files.resolve_hadoop_path(
                    self.spark, files.join(self.path, folder)
                )
                file_system.delete(path, True)
                del self._own_folders[folder]

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder and return the relative path of each date partition."""
        folder = f"write=w{uuid.uuid4().hex}"
        path = files.join(self.path, folder)
        options = _WRITE_OPTIONS.get(self.file_format, {})
        if DATE not in df.columns:
            df.write.save(path, self.file_format, **options)
            return {_WHOLE_TABLE: folder}
        df.write.save(path, self.file_format, partitionBy=DATE, **options)
        partitions = files.list_names(self.spark, path, prefix=f"{DATE}=")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partitions}

    def _last_commit(self) -> _Commit | None:
        """Return the latest commit, listing commit files only if the cache is empty or stale."""
        if not self._known or files.exists(
            self.spark, self._commit_file(self._known.number + 1)
        ):
            path = files.find_last_glob_match(
                self.spark, files.join(self.path, "_commits", "*.json")
            )
            self._known = (
                _Commit(**json.loads(files.read_text(self.spark, path)))
                if path
                else None
            )
        return self._known

    def _commit_file(self, number: int) -> str:
        return files.join(self.path, "_commits", f"{number:010d}.json")


def get_affected_dates(df: DataFrame) -> set[date]:
    """Collect the distinct event dates: one value per calendar day, regardless of fleet size."""
    return {row[DATE] for row in df.select(DATE).distinct().collect()}


def expand_dates(dates: Collection[date], before: int = 0, after: int = 0) -> set[date]:
    """Return the dates plus the given number of days before and after each."""
    return {
        day + timedelta(offset) for day in dates for offset in range(-before, after + 1)
    }


def _broadcast_changed_keys(
    changes: DataFrame, keys: Sequence[str], dates: set[date]
) -> DataFrame:
    return broadcast(changes.where(col(DATE).isin(dates)).select(*keys))
