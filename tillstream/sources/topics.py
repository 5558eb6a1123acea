"""Topics of raw records, backed by Kafka or a folder of Parquet files."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillstream import storage
from tillstream.frames import project
from tillstream.operators.positions import unconsumed_predicate

RECORD_SCHEMA = "seq bigint, partition_no bigint, arrived_at timestamp, payload string"
RECORD_COLUMNS = ("seq", "partition_no", "arrived_at", "payload")
DEFAULT_BATCH_FILES = 1000
DEFAULT_BATCH_RECORDS = 10_000_000
DEFAULT_PARTITIONS = 8
KAFKA_EARLIEST = -2


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder. ``batch_limit`` is the maximum number of files per micro-batch."""

    path: str
    batch_limit: int | None = None
    partitions: int = DEFAULT_PARTITIONS

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream records from the folder and its subfolders, beginning at each partition's start offset."""
        records_df = create_record_stream_reader(spark, self.batch_limit).parquet(
            self.path, recursiveFileLookup=True
        )
        return records_df.filter(unconsumed_predicate(start_offsets or {}))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame) -> None:
        """Append one record per ``payload``, with a ``seq`` above the current maximum.

        Each task distributes its records round-robin across ``partitions``. Concurrent publishers are not supported.
        """
        spark = messages.sparkSession
        storage.make_folder(spark, self.path)
        next_seq = self.read(spark).selectExpr("coalesce(max(seq) + 1, 0)").first()[0]
        records_df = project(
            messages,
            seq=f"{next_seq} + monotonically_increasing_id()",
            partition_no=f"(monotonically_increasing_id() + spark_partition_id()) % {self.partitions}",
            arrived_at="current_timestamp()",
            payload="payload",
        )
        records_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``batch_limit`` is the maximum number of records per micro-batch.

    Requires Spark's Kafka connector, to which ``options`` are passed. A record's ``seq`` is its
    offset, so it is ordered and unique only within a ``partition_no``.
    """

    servers: str
    name: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partitions: int = 0

    def reader_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Build options to read from ``start_offsets`` (earliest by default) and discover new partitions.

        Kafka requires an offset for every partition, so set ``partitions`` if ``start_offsets`` omits the last ones.
        """
        offsets = "earliest"
        if start_offsets:
            partition_ids = range(max(self.partitions, max(start_offsets) + 1))
            offsets = json.dumps(
                {
                    self.name: {
                        p: start_offsets.get(p, KAFKA_EARLIEST) for p in partition_ids
                    }
                }
            )
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": offsets,
            **rate_limit_options,
            **self.options,
        }

    def stream(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream records, beginning at each partition's start offset."""
        return from_kafka(
            spark.readStream.load(format="kafka", **self.reader_options(start_offsets))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return from_kafka(spark.read.load(format="kafka", **self.reader_options()))

    def publish(self, messages: DataFrame) -> None:
        """Send one unkeyed record per ``payload``. Delivery is at-least-once: a retried task resends its records."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.selectExpr("payload AS value").write.save(format="kafka", **options)


Topic = FolderTopic | KafkaTopic


def create_record_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes record files oldest first and never skips them due to age."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    return project(
        kafka_df,
        seq="`offset`",
        partition_no="bigint(`partition`)",
        arrived_at="`timestamp`",
        payload="string(value)",
    )


def open_topic(location: str, batch_limit: int | None = None) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value]``, otherwise a folder topic."""
    if not location.startswith("kafka://"):
        return FolderTopic(location, batch_limit or DEFAULT_BATCH_FILES)
    url = urlsplit(location)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError("expected a Kafka topic as kafka://host:port/name")
    options = dict(parse_qsl(url.query))
    num_partitions = int(options.pop("partitions", 0))
    return KafkaTopic(
        url.netloc, name, batch_limit or DEFAULT_BATCH_RECORDS, options, num_partitions
    )
