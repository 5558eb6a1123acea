"""Base classes and helpers for streaming query lifecycle and state management."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream import storage
from tillstream.frames import cached, compact_partitions
from tillstream.session import defaults, overrides
from tillstream.sinks.tables import KeyedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job."""

    progress: str
    """The job's checkpoint folder. A later run with the same folder resumes from it."""

    interval: str | None = None
    """The trigger interval (minimum time between batches), such as '2 seconds'."""

    follow: bool = False
    """Whether to wait for new records indefinitely instead of stopping once caught up."""

    after_batch: Callable[[int], None] | None = None
    """Called with the batch ID after the output is written and before the batch is committed."""

    state_partitions: int | None = None
    """The number of state store partitions, which cannot change after the first run. Defaults to the
    session's shuffle partitions if set, otherwise one per core."""


class StreamJob(ABC):
    """Base class for jobs that transform a stream of raw records into tables under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        """Start and yield each of the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    def run(self, records: DataFrame, options: RunOptions) -> None:
        """Run until caught up, or indefinitely with ``options.follow``. Stop all queries if one fails."""
        queries: list[StreamingQuery] = []
        try:
            for query in self.start(records, options):
                queries.append(query)
            if options.interval and not options.follow:
                for query in queries:
                    query.processAllAvailable()
            else:
                _await_all(queries)
        finally:
            for query in queries:
                query.stop()

    def run_through(
        self, streams: Iterable[DataFrame], options: RunOptions
    ) -> DataFrame:
        """Process each of ``streams`` in order, restarting in between, and return the result."""
        for records in streams:
            self.run(records, options)
        return self.result()


class ForeachBatchJob(StreamJob):
    """A job that reads each batch once for all its outputs and keeps its state in its own tables."""

    @abstractmethod
    def process(self, records: DataFrame, batch_id: int) -> None:
        """Write the outputs of one batch. The same batch is replayed after a failure."""

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        require_matching_progress(self, options)
        yield start_foreach_batch(records, self.process, options, "batches")


class StatefulAggregationJob(StreamJob):
    """A job that keeps aggregates in Spark's state store and upserts the rows each batch updates.

    Subclasses declare the output table's ``KEYS`` and ``VALUES`` schemas and implement ``aggregate``.
    """

    KEYS: str
    VALUES: str

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/current", self.KEYS, self.VALUES)

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated by a batch."""
        self.table.upsert(updates, batch_id)

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        require_matching_progress(self, options)
        yield start_aggregation_query(
            self.aggregate(records), self.publish, options, "aggregate"
        )

    def result(self) -> DataFrame:
        return self.table.current()


def _await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as a failure is detected."""
    while any(query.isActive for query in queries):
        for query in queries:
            query.awaitTermination(timeout=1)
    for query in queries:
        query.awaitTermination()


def require_matching_progress(job: StreamJob, options: RunOptions) -> None:
    """Raise if output tables exist without a checkpoint, as they would treat new batches as replays."""
    if storage.glob_paths(job.spark, f"{options.progress}/*/metadata"):
        return
    markers = storage.glob_paths(job.spark, f"{job.output}/*/batches=[0-9]*/_SUCCESS")
    # The keyed store is exempt: it assigns its own batch IDs and may hold initial values.
    if {marker.split("/")[-3] for marker in markers} - {"store"}:
        raise ValueError(
            f"{job.output} holds the output of a run whose progress isn't in {options.progress}"
        )


def start_query(
    writer: DataStreamWriter, options: RunOptions, name: str
) -> StreamingQuery:
    """Start a query with the configured trigger and its own checkpoint location."""
    if options.follow or options.interval:
        writer = writer.trigger(processingTime=options.interval or "0 seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start(checkpointLocation=f"{options.progress}/{name}")


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    options: RunOptions,
    name: str,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch's new or updated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.ScratchScope():
            write_batch(batch_df, batch_id)
        if options.after_batch:
            options.after_batch(batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return start_query(writer, options, name)


def start_aggregation_query(
    aggregated: DataFrame,
    publish: Callable[[DataFrame, int], None],
    options: RunOptions,
    name: str,
    large_state: bool = False,
) -> StreamingQuery:
    """Start an aggregation query that calls ``publish`` with each batch's updated rows, if any.

    Set ``large_state`` to keep unbounded state in RocksDB instead of on the heap. Session settings take precedence.
    """

    def publish_if_nonempty(updates: DataFrame, batch_id: int) -> None:
        # count() forces execution, which Spark needs to update its state even if the sink skips a replay.
        with cached(updates):
            if row_count := updates.count():
                publish(compact_partitions(updates, row_count), batch_id)

    spark = aggregated.sparkSession
    default_conf = {
        _SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        **(ROCKSDB_STATE_SETTINGS if large_state else {}),
    }
    override_conf = (
        {_SHUFFLE_PARTITIONS_KEY: str(options.state_partitions)}
        if options.state_partitions
        else {}
    )
    with defaults(spark, default_conf), overrides(spark, override_conf):
        return start_foreach_batch(aggregated, publish_if_nonempty, options, name)


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str
) -> tuple[str, str] | None:
    """Return the minimum ``start_col`` and maximum ``end_col`` as SQL constants, or None if ``df`` is empty."""
    min_start, max_end = df.selectExpr(
        f"unix_micros(min({start_col}))", f"unix_micros(max({end_col}))"
    ).first()
    return (
        None
        if min_start is None
        else (f"timestamp_micros({min_start})", f"timestamp_micros({max_end})")
    )
