"""Idempotent incremental loads, applied in increasing load ID order."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillstream import storage


class IncrementalTable(ABC):
    """Base class for incrementally loaded tables under ``output``. Empty marker folders track load state."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._ledger = f"{output}/_loads"

    def load(self, records: DataFrame, load_id: int) -> None:
        """Apply a load unless it already completed. Reject it if a load with a higher ID has started."""
        if storage.glob_paths(self.spark, f"{self._ledger}/{load_id}/done"):
            return
        started_ids = [
            int(path.rpartition("/")[2])
            for path in storage.glob_paths(self.spark, f"{self._ledger}/*")
        ]
        if load_id < max(started_ids, default=load_id):
            raise ValueError(
                f"load {load_id} was never applied and needs a number above {max(started_ids)}"
            )
        storage.make_folder(self.spark, f"{self._ledger}/{load_id}")
        self.apply(records, load_id)
        storage.make_folder(self.spark, f"{self._ledger}/{load_id}/done")

    @abstractmethod
    def apply(self, records: DataFrame, load_id: int) -> None:
        """Write one load. Must be idempotent, because retrying a failed load calls it again."""
