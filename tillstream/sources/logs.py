"""Read a feed's stored log as a table or replay it as a stream."""

import math
import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream import storage
from tillstream.functions.times import timestamp_literal
from tillstream.sources.topics import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    create_record_stream_reader,
)

MIN_SPLIT_BYTES = 4 << 20
ROW_GROUP_BYTES = 128 << 20
BATCH_BYTES_PER_CORE = 128 << 20


class StoredLog:
    """A feed's records in a Parquet file or folder, which may be partitioned.

    Streaming uses the same code path regardless of log size. ``batch_bytes`` is the approximate maximum
    micro-batch size; by default it scales with the number of cores.
    """

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self.spark = spark
        self.path = path
        self.files, self.size_bytes = storage.get_file_count_and_size(spark, path)
        self.cores = spark.sparkContext.defaultParallelism
        self.batch_bytes = batch_bytes or self.cores * BATCH_BYTES_PER_CORE

    def _scan(self) -> DataFrame:
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .parquet(self.path)
            .selectExpr(*RECORD_COLUMNS)
        )

    def records(self) -> DataFrame:
        """Read the whole log as a batch DataFrame.

        Decoding costs far more than reading, so the log is repartitioned if the scan would underutilize
        the available cores. Otherwise it is decoded without a shuffle.
        """
        df = self._scan()
        return df.repartition(self.cores, "seq") if self._leaves_cores_idle(df) else df

    def _leaves_cores_idle(self, df: DataFrame) -> bool:
        if self.files >= self.cores or self.size_bytes >= self.cores * ROW_GROUP_BYTES:
            return False
        if self.size_bytes < self.cores * MIN_SPLIT_BYTES:
            return True
        num_nonempty_partitions = (
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return 4 * num_nonempty_partitions < 3 * self.cores

    def _limit(self, min_batches: int) -> int:
        return min(self.batch_bytes, self.size_bytes // min_batches + 1)

    def _stream(self, path: str, **options: object) -> DataFrame:
        if storage.is_file(self.spark, path):
            # Spark's file stream source requires a directory or glob, so use a glob that matches only this file.
            parent, name = posixpath.split(path)
            path = posixpath.join(parent, f"{{{name}}}")
        return (
            create_record_stream_reader(self.spark)
            .options(**options)
            .parquet(path)
            .selectExpr(*RECORD_COLUMNS)
        )

    def stream(self, min_batches: int = 2) -> DataFrame:
        """Stream the log's files in no guaranteed order, without splitting or copying them."""
        return self._stream(self.path, maxBytesPerTrigger=self._limit(min_batches))

    def stream_paced(self, min_batches: int = 2) -> DataFrame:
        """Like ``stream``, but first split oversized files into scratch copies. Other files are read in place."""
        max_bytes = self._limit(min_batches) // 2 + 1
        reader = self.spark.read.schema(RECORD_SCHEMA)
        oversized_df = reader.parquet(self.path).filter(
            f"_metadata.file_size > {max_bytes}"
        )
        file_sizes_df = oversized_df.select(
            "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        num_partitions = file_sizes_df.selectExpr(
            f"nvl(sum(file_size), 0) DIV {max_bytes} + 1"
        ).first()[0]
        folder = storage.allocate_scratch_path(self.spark, "pieces")
        oversized_df.selectExpr(*RECORD_COLUMNS).repartition(
            num_partitions, "seq"
        ).write.parquet(folder)
        in_place_df = self._stream(self.path, maxBytesPerTrigger=max_bytes).filter(
            f"_metadata.file_size <= {max_bytes}"
        )
        return in_place_df.union(self._stream(folder, maxBytesPerTrigger=max_bytes))

    def stream_in_order(
        self, predicate: str = "true", min_batches: int = 2
    ) -> DataFrame:
        """Stream a copy of the records that match ``predicate``, in batches of ascending ``seq``."""
        num_batches = math.ceil((self.size_bytes + 1) / self._limit(min_batches))
        folder = storage.allocate_scratch_path(self.spark, "ordered")
        self._scan().filter(predicate).repartitionByRange(
            num_batches * self.cores, "seq"
        ).write.parquet(folder)
        storage.set_ascending_mtimes(
            self.spark,
            sorted(
                storage.glob_paths(self.spark, f"{folder}/part-*"),
                key=_parse_part_number,
            ),
        )
        return self._stream(folder, maxFilesPerTrigger=self.cores)

    def replay_around(self, cutoff: datetime) -> list[DataFrame]:
        """Return streams for two runs of a job: records that arrived before ``cutoff``, then all records.

        Records before and after the cutoff use separate sources over the original files, and the later source
        matches no files in the first run. Each scan uses Parquet statistics to skip data outside its range.
        """
        before_cutoff = f"arrived_at < {timestamp_literal(cutoff)}"
        early_df = self.stream(min_batches=1).filter(before_cutoff)
        empty_df = self._stream(self.path, pathGlobFilter="_none")
        full_df = self.stream(min_batches=1)
        return [
            early_df.union(late_df.filter(f"NOT {before_cutoff}"))
            for late_df in (empty_df, full_df)
        ]


def _parse_part_number(file: str) -> int:
    return int(posixpath.basename(file).split("-")[1])
