"""Parquet tables with exactly-once writes per batch ID.

Every write creates a new segment, a folder named after its batch range, which is committed by its
``_SUCCESS`` marker. Nothing is overwritten, so an interrupted write leaves the table unchanged.
A table supports one writer at a time, and batch IDs must be increasing.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import storage
from tillstream.frames import cached, run_pipelined, project, summarize, union_all

Transform = Callable[[DataFrame], DataFrame]

FOLDERS_PER_MERGE = 16
MAX_PRUNING_VALUES = 1000
# Batch ID for a job's initial state, which precedes the stream's first batch.
INITIAL_BATCH_ID = -1


class _Segment(NamedTuple):
    """A folder that holds batches ``first`` to ``last``, rewritten ``level`` times."""

    last: int
    level: int
    first: int
    folder: str


class BatchTable:
    """A table written in batches, with the columns of ``schema`` plus ``batch_id``.

    Small segments are compacted as they accumulate, so a read opens a logarithmic number of them.
    Files are sorted by ``cluster_by`` to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self.partition_by = partition_by
        self.cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._read(_list_live_segments(self.spark, self.path))

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None for a new table."""
        return max(
            (
                segment.last
                for segment in _list_committed_segments(self.spark, self.path)
            ),
            default=None,
        )

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that don't supply their own."""
        last = self.last_batch()
        return 0 if last is None else last + 1

    def holds(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch is committed, so that writing it would be a replay."""
        last = self.last_batch()
        return last is not None and batch_id <= last

    def append(self, rows: DataFrame, batch_id: int, first: int | None = None) -> None:
        """Append a batch, unless it is a replay.

        If ``rows`` has its own ``batch_id`` column, one call can append batches ``first`` through ``batch_id``.
        """
        live_segments = _list_live_segments(self.spark, self.path)
        if live_segments and batch_id <= live_segments[0].last:
            return
        self._extend(
            live_segments,
            self._write(rows, batch_id if first is None else first, batch_id, level=0),
        )

    def append_each(
        self, build_batch: Callable[[int], DataFrame], batch_ids: range
    ) -> None:
        """Append each of ``batch_ids``, skipping replays. The batches must not depend on the table's contents.

        Batches are computed and written concurrently, but committed in order.
        """
        live_segments = _list_live_segments(self.spark, self.path)
        last_committed_id = live_segments[0].last if live_segments else None

        def write(batch_id: int) -> _Segment:
            return self._write(
                build_batch(batch_id), batch_id, batch_id, level=0, marked=False
            )

        def commit(segment: _Segment) -> None:
            storage.make_file(self.spark, f"{segment.folder}/_SUCCESS")
            self._extend(live_segments, segment)

        pending_ids = (
            batch_id
            for batch_id in batch_ids
            if last_committed_id is None or batch_id > last_committed_id
        )
        run_pipelined(
            self.spark, (partial(write, batch_id) for batch_id in pending_ids), commit
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with a batch, unless it is a replay."""
        if self.holds(batch_id):
            return
        first = min(
            (
                segment.first
                for segment in _list_committed_segments(self.spark, self.path)
            ),
            default=batch_id,
        )
        self._discard_own_obsolete()
        self._write(rows, first=first, last=batch_id, level=0)

    def rewrite(self, transform: Transform, through: int | None = None) -> None:
        """Rewrite batches up to and including ``through`` (all by default) by applying ``transform``.

        The result must have a ``batch_id`` column. Rows of later batches are unchanged.
        """
        live_segments = _list_live_segments(self.spark, self.path)
        segments = [
            segment
            for segment in live_segments
            if through is None or segment.first <= through
        ]
        in_range = "true" if through is None else f"batch_id <= {through}"

        def transform_in_range(rows: DataFrame) -> DataFrame:
            return transform(rows.filter(in_range)).unionByName(
                rows.filter(f"NOT {in_range}")
            )

        if segments:
            self._rewrite(segments, transform_in_range)

    def _extend(self, segments: list[_Segment], new_segment: _Segment) -> None:
        """Prepend ``new_segment`` to the live ``segments`` and compact them once enough have accumulated."""
        segments.insert(0, new_segment)
        while (
            len(segments) >= FOLDERS_PER_MERGE
            and segments[FOLDERS_PER_MERGE - 1].level <= segments[0].level
        ):
            compact = (
                self._condense_all
                if len(segments) == FOLDERS_PER_MERGE
                else self._condense
            )
            segments[:FOLDERS_PER_MERGE] = [
                self._rewrite(segments[:FOLDERS_PER_MERGE], compact)
            ]

    def _condense(self, rows: DataFrame) -> DataFrame:
        """Prepare the rows of several segments for compaction into one."""
        return rows.hint("rebalance", *filter(None, [self.partition_by]))

    def _condense_all(self, rows: DataFrame) -> DataFrame:
        """Like ``_condense``, but for a full compaction, which leaves no older segments."""
        return self._condense(rows)

    def _rewrite(self, parts: Sequence[_Segment], transform: Transform) -> _Segment:
        self._discard_own_obsolete()
        level = max(segment.level for segment in parts) + 1
        return self._write(
            transform(self._read(parts)), parts[-1].first, parts[0].last, level
        )

    def _discard_own_obsolete(self) -> None:
        """Delete this run's segments that an earlier rewrite superseded. The delay gives readers time to finish."""
        for folder in filter(
            storage.is_own, list_obsolete_folders(self.spark, self.path)
        ):
            storage.delete_managed_folder(self.spark, folder)

    def _read(self, parts: Sequence[_Segment]) -> DataFrame:
        if not parts:
            empty_df = project(
                self.spark.range(1).limit(0), **dict.fromkeys(self.schema.names, "NULL")
            )
            return self._conform(empty_df)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(segment.folder for segment in parts)).drop("batches")

    def _conform(self, rows: DataFrame) -> DataFrame:
        casts = {
            f.name: f"CAST({f.name} AS {f.dataType.simpleString()})"
            for f in self.schema
        }
        return project(rows, **casts)

    def _write(
        self, rows: DataFrame, first: int, last: int, level: int, marked: bool = True
    ) -> _Segment:
        if "batch_id" not in rows.columns:
            rows = project(rows, "*", batch_id=str(last))
        folder = storage.allocate_folder_path(
            self.path, f"batches={first}_{last}_{level}_"
        )
        rows = self._conform(rows)
        writer = (
            rows.sortWithinPartitions(self.cluster_by) if self.cluster_by else rows
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked)
        writer.parquet(folder, partitionBy=self.partition_by)
        return _Segment(last, level, first, folder)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key. Each batch writes only the changed rows.

    ``matching`` uses ``cluster_by`` to skip clusters that a batch doesn't touch, so that column must be
    functionally dependent on the key, as a request's day is on its ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        cluster_by: str | None = None,
    ):
        super().__init__(
            spark, path, f"{keys}, {values}, removed boolean", cluster_by=cluster_by
        )
        self.keys = StructType.fromDDL(keys).names
        self.values = StructType.fromDDL(values).names

    def current(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self._current(_list_live_segments(self.spark, self.path), lambda df: df)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the distinct keys in ``keys_df``, which should be cheap to compute."""
        renamed_keys_df = project(
            keys_df, **{f"wanted_{key}": key for key in self.keys}
        )
        join_condition = F.expr(
            " AND ".join(f"{key} <=> wanted_{key}" for key in self.keys)
        )
        return self._current(
            _list_live_segments(self.spark, self.path),
            lambda df: self._prune(df, keys_df).join(
                renamed_keys_df, join_condition, "left_semi"
            ),
        )

    def narrowed(self, key_filter: Transform) -> DataFrame:
        """Return the current rows that pass ``key_filter``, which runs before the shuffle and must use only keys."""
        return self._current(_list_live_segments(self.spark, self.path), key_filter)

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the current rows written by ``batch_id`` or a later batch."""
        segments = [
            segment
            for segment in _list_live_segments(self.spark, self.path)
            if segment.last >= batch_id
        ]
        return self._current(segments, lambda df: df.filter(f"batch_id >= {batch_id}"))

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must have unique keys. Rows where ``removed`` is true are tombstones."""
        if "removed" not in rows.columns:
            rows = project(rows, "*", removed="false")
        self.append(rows, batch_id)

    def merge(
        self, changes: DataFrame, batch_id: int, combine: Transform, cache: bool = True
    ) -> None:
        """Union ``changes`` with the stored rows for the same keys, apply ``combine`` and upsert the result.

        The input to ``combine`` has an ``is_stored`` column that flags the stored rows. ``changes`` is used
        twice, so it is cached; disable ``cache`` if it already derives from a small cached DataFrame.
        """
        last = self.last_batch()
        incoming_df = project(changes, "*", is_stored="false")
        if last is None:
            self.upsert(combine(incoming_df), batch_id)
        elif batch_id > last:
            with cached(incoming_df) if cache else nullcontext():
                stored_df = project(self.matching(incoming_df), "*", is_stored="true")
                self.upsert(combine(union_all([incoming_df, stored_df])), batch_id)

    def add(self, increments: DataFrame, batch_id: int, cache: bool = True) -> None:
        """Add ``increments``, one row per key, to the stored values."""
        sum_exprs = {column: f"sum({column})" for column in self.values}
        self.merge(
            increments,
            batch_id,
            lambda rows: summarize(rows, *self.keys, **sum_exprs),
            cache,
        )

    def _current(self, parts: Sequence[_Segment], row_filter: Transform) -> DataFrame:
        """Apply ``row_filter`` to the rows in ``parts`` and return the latest version per key, excluding tombstones."""
        versions_df = row_filter(self._read(parts)) if parts else self._read(parts)
        latest_df = self._condense(versions_df) if len(parts) > 1 else versions_df
        return latest_df.filter("NOT removed").drop("removed", "batch_id")

    def _condense(self, rows: DataFrame) -> DataFrame:
        columns = [*self.values, "removed", "batch_id"]
        return summarize(
            rows, *self.keys, **{name: f"max_by({name}, batch_id)" for name in columns}
        )

    def _condense_all(self, rows: DataFrame) -> DataFrame:
        """Compact the rows and drop tombstones, since no older versions remain for them to mask."""
        return self._condense(rows).filter("NOT removed")

    def _prune(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Filter to the ``cluster_by`` values in ``keys_df``, unless there are too many or one is null."""
        if not self.cluster_by:
            return rows
        cluster_rows = (
            keys_df.select(self.cluster_by).distinct().take(MAX_PRUNING_VALUES + 1)
        )
        cluster_values = [value for (value,) in cluster_rows]
        if len(cluster_values) > MAX_PRUNING_VALUES or None in cluster_values:
            return rows
        return rows.filter(F.col(self.cluster_by).isin(cluster_values))


def _list_committed_segments(spark: SparkSession, path: str) -> list[_Segment]:
    """List a table's committed segments, latest first."""
    segments = []
    for marker in storage.glob_paths(spark, f"{path}/batches=*/_SUCCESS"):
        name = marker.split("/")[-2]
        first, last, level = map(int, name.removeprefix("batches=").split("_")[:3])
        segments.append(_Segment(last, level, first, f"{path}/{name}"))
    return sorted(segments, reverse=True)


def _exclude_superseded(parts: Sequence[_Segment]) -> list[_Segment]:
    live_segments: list[_Segment] = []
    for segment in parts:
        if not live_segments or segment.last < live_segments[-1].first:
            live_segments.append(segment)
    return live_segments


def _list_live_segments(spark: SparkSession, path: str) -> list[_Segment]:
    """List the committed segments that have not been superseded, latest first."""
    return _exclude_superseded(_list_committed_segments(spark, path))


def list_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders of a table's superseded segments.

    A run deletes only the folders it wrote. The table's owner is responsible for cleaning up the rest.
    """
    segments = _list_committed_segments(spark, path.rstrip("/"))
    live_segments = _exclude_superseded(segments)
    return [segment.folder for segment in segments if segment not in live_segments]
