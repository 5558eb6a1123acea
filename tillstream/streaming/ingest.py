"""Topic ingestion jobs: raw backlog ingestion and migration from another consumer."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import storage
from tillstream.frames import project, summarize
from tillstream.functions.amounts import TOTAL_TYPE, total
from tillstream.functions.times import utc_date
from tillstream.operators.decode import validate_feeds
from tillstream.operators.positions import filter_unconsumed
from tillstream.sources.topics import RECORD_SCHEMA
from tillstream.streaming.job import (
    StatefulAggregationJob,
    RunOptions,
    StreamJob,
    start_query,
)


class RawIngestion(StreamJob):
    """Append every record, unparsed and exactly once, to a table partitioned by arrival day.

    The topic's batch limit and the trigger interval control how fast a backlog is drained.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.path = f"{output}/records"

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        dated_records = project(records, "*", arrival_day=utc_date("arrived_at"))
        writer = dated_records.writeStream.format("parquet").partitionBy("arrival_day")
        yield start_query(writer.option("path", self.path), options, "landing")

    def records(self) -> DataFrame:
        """Read the ingested records."""
        return self.spark.read.schema(f"{RECORD_SCHEMA}, arrival_day date").parquet(
            self.path
        )

    def result(self) -> DataFrame:
        """Return a manifest per partition and arrival day for reconciliation against the topic."""
        return summarize(
            self.records(),
            "partition_no",
            "arrival_day",
            records="count(*)",
            null_payloads="count_if(payload IS NULL)",
            payload_bytes="coalesce(sum(octet_length(payload)), 0)",
            first_seq="min(seq)",
            last_seq="max(seq)",
        )


class ConsumerMigration(StatefulAggregationJob):
    """Resume the feeds from another consumer's offsets and keep those offsets up to date.

    ``positions`` (topic, partition_no, next_seq) is read once, at startup. Run the job on the
    stream returned by ``new_records``. The output table holds each partition's offset, plus the
    record count and amount consumed since the migration, and can be reused as ``positions``.
    """

    KEYS = "topic string, partition_no bigint"
    VALUES = f"records bigint, amount {TOTAL_TYPE}, next_seq bigint"

    def __init__(self, spark: SparkSession, output: str, positions: DataFrame):
        super().__init__(spark, output)
        self.start_positions = storage.materialize(positions)

    def new_records(self, topics: Mapping[str, DataFrame]) -> DataFrame:
        """Union the unconsumed records of ``topics``, which are keyed by feed, into one stream."""
        return validate_feeds(filter_unconsumed(topics, self.start_positions))

    def aggregate(self, records: DataFrame) -> DataFrame:
        return summarize(
            records,
            "feed AS topic",
            "partition_no",
            records="count(*)",
            amount=total("worth"),
            next_seq="max(seq) + 1",
        )

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        positions = self.start_positions.select("topic", "partition_no", "next_seq")
        initial_rows = project(positions, "*", records="0", amount="0")
        self.table.upsert(initial_rows, batch_id=-1)
        yield from super().start(records, options)
