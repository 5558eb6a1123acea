"""Key-value store for dashboards, mapping each ``store_key`` and ``field`` to a string ``value``.

Jobs always write absolute values, never increments, so writes are idempotent.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import batched
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DecimalType

from tillstream.frames import project, union_all
from tillstream.functions.amounts import TOTAL_TYPE, format_decimal
from tillstream.sinks.tables import INITIAL_BATCH_ID, KeyedTable
from tillstream.storage import ScratchScope, materialize

ENTRY_KEY_SCHEMA = "store_key string, field string"


class KeyedStore(Protocol):
    """The interface that jobs use to write to a key-value store."""

    def upsert(self, entries: DataFrame) -> None:
        """Insert or update ``entries``, leaving other entries unchanged."""

    def restore(self, entries: DataFrame, prefixes: Sequence[str]) -> None:
        """Replace the contents of all keys that start with any of ``prefixes`` with ``entries``."""


def as_text(entries: DataFrame) -> DataFrame:
    """Convert entry values to strings for storage. Decimals and doubles convert losslessly."""
    value_type = entries.schema["value"].dataType
    has_decimal_places = isinstance(value_type, DecimalType) and value_type.scale > 0
    value_expr = format_decimal("value") if has_decimal_places else "string(value)"
    return project(entries, "store_key", "field", value=value_expr)


class ParquetStore:
    """A Parquet-backed store. It supports a single writer, so concurrent jobs each need their own."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ENTRY_KEY_SCHEMA, "value string")

    def read(self, value_type: str = "string") -> DataFrame:
        """Return the current entries. Values that cannot be cast to ``value_type`` become null."""
        value_expr = f"try_cast(value AS {value_type})"
        return project(self._table.current(), "store_key", "field", value=value_expr)

    def upsert(self, entries: DataFrame) -> None:
        """Insert or update ``entries``, leaving other entries unchanged."""
        self._table.upsert(as_text(entries), self._table.next_batch())

    def restore(self, entries: DataFrame, prefixes: Sequence[str]) -> None:
        """Atomically replace the contents of all keys that start with any of ``prefixes`` with ``entries``."""
        matches_prefix = " OR ".join(
            f"startswith(store_key, '{prefix}')" for prefix in prefixes
        )
        snapshot_df = union_all(
            [as_text(entries), self.read().filter(f"NOT ({matches_prefix})")]
        )
        self._table.replace(
            project(snapshot_df, "*", removed="false"), self._table.next_batch()
        )


class RedisStore:
    """A store backed by Redis hashes. Each task calls ``connect`` to get a ``redis.Redis``-compatible client."""

    def __init__(self, connect: Callable[[], Any], commands_per_trip: int = 1000):
        self.connect = connect
        self.commands_per_trip = commands_per_trip

    def upsert(self, entries: DataFrame) -> None:
        """Insert or update ``entries``, leaving other entries unchanged."""
        connect = self.connect
        commands_per_trip = self.commands_per_trip

        def write_partition(rows: Iterable[Row]) -> None:
            with connect() as client:
                pipeline = client.pipeline(transaction=False)
                for count, (store_key, field, value) in enumerate(rows, start=1):
                    pipeline.hset(store_key, field, value)
                    if count % commands_per_trip == 0:
                        pipeline.execute()
                pipeline.execute()

        as_text(entries).foreachPartition(write_partition)

    def restore(self, entries: DataFrame, prefixes: Sequence[str]) -> None:
        """Materialize ``entries``, delete the keys that start with any of ``prefixes``, then write the entries."""
        with ScratchScope(), self.connect() as client:
            entries = materialize(entries)
            for prefix in prefixes:
                for keys in batched(
                    client.scan_iter(f"{prefix}*", self.commands_per_trip),
                    self.commands_per_trip,
                ):
                    client.unlink(*keys)
            self.upsert(entries)


def open_store(spark: SparkSession, location: str) -> KeyedStore:
    """Open a Redis store for a ``redis://`` or ``rediss://`` URL, or a Parquet store for any other location."""
    if not location.startswith(("redis://", "rediss://")):
        return ParquetStore(spark, location)
    try:
        import redis
    except ImportError as exc:
        raise RuntimeError(
            "a Redis store needs the redis package on every node"
        ) from exc
    return RedisStore(partial(redis.Redis.from_url, location))


class PublishedTotals:
    """A table of running totals that publishes each batch's changes to a store.

    ``sums`` is the DDL schema of the summed columns; only ``value`` is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: KeyedStore,
        sums: str = f"value {TOTAL_TYPE}",
    ):
        self.table = KeyedTable(spark, path, ENTRY_KEY_SCHEMA, sums)
        self.store = store

    def open(self, initial_totals: DataFrame) -> None:
        """Seed the table with ``initial_totals``. This is a no-op once a batch has been applied."""
        if not self.table.holds(INITIAL_BATCH_ID + 1):
            self.add(initial_totals, INITIAL_BATCH_ID)

    def add(self, increments: DataFrame, batch_id: int, cache: bool = True) -> None:
        """Apply a batch exactly once. A replay still republishes it in case the earlier store write failed."""
        self.table.add(increments, batch_id, cache)
        self.store.upsert(self.table.changed_by(batch_id))

    def entries(self) -> DataFrame:
        """Return the entries from the store if it is a ``ParquetStore``, otherwise from the totals table."""
        if isinstance(self.store, ParquetStore):
            return self.store.read(TOTAL_TYPE)
        return self.table.current().select("store_key", "field", "value")
