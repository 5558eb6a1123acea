"""Drain a payment backlog with a per-partition rate limit in records per second."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.frames import ROWS_PER_TASK, compact_partitions, project, summarize
from tillstream.functions.amounts import TOTAL_TYPE, total
from tillstream.operators.decode import validate_feeds
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.positions import filter_unconsumed
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.sinks.tables import BatchTable
from tillstream.storage import (
    ScratchScope,
    delete_managed_folder,
    materialize,
    allocate_scratch_path,
)


class RateLimitedConsumer:
    """Consume stored payment records in batches with the same record limit for every partition.

    Spark's file source can only limit batches by whole files, so each run first plans the ``seq`` range
    for every batch and partition, and stages the raw records in one scratch folder per batch.
    Each batch then reads and decodes only its own folder, regardless of backlog size. The ledger of consumed
    ranges also serves as the checkpoint, so a run can be stopped at any time.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"partition_no bigint, records bigint, first_seq bigint, next_seq bigint, amount {TOTAL_TYPE}"
        self.ledger = BatchTable(spark, f"{output}/ledger", schema)

    def run(
        self,
        backlog: DataFrame,
        rate: float,
        interval: float,
        max_batches: int | None = None,
        wait: bool = True,
    ) -> None:
        """Consume up to ``rate * interval`` records per partition every ``interval`` seconds.

        With ``wait=False`` the same batches run concurrently, but are still committed to the ledger in order.
        """
        if (partition_limit := math.floor(round(rate * interval, 6))) < 1:
            raise ValueError(
                "the rate and the interval must allow at least one record per batch"
            )
        positions = project(self.ledger.read(), "*", topic="'payment'")
        pending = filter_unconsumed({"payment": backlog}, positions)["payment"].select(
            "partition_no", "seq", "payload"
        )
        first_id = (self.ledger.last_batch() or 0) + 1
        id_filter = (
            "true" if max_batches is None else f"batch_id < {first_id + max_batches}"
        )
        with ScratchScope():
            ranges = materialize(
                _plan_batch_ranges(
                    pending.drop("payload"), partition_limit, first_id
                ).filter(id_filter)
            )
            last_id, largest = ranges.selectExpr(
                "max(batch_id)", f"sum(if(batch_id = {first_id}, records, 0))"
            ).first()
            if last_id is None:
                return
            with _stage_batches(
                _with_batch_ids(pending, ranges), largest
            ) as read_batch:
                self._consume(
                    read_batch, range(first_id, last_id + 1), interval if wait else None
                )

    def result(self) -> DataFrame:
        """Return the ledger, with one row per batch and non-empty partition. Batch numbers start at 1."""
        return self.ledger.read().selectExpr(
            "batch_id AS batch_no", "* EXCEPT (batch_id)"
        )

    def _consume(
        self,
        read_batch: Callable[[int], DataFrame],
        batch_ids: range,
        interval: float | None,
    ) -> None:
        if interval is None:
            self.ledger.append_each(
                lambda batch_id: _build_ledger_rows(read_batch(batch_id)), batch_ids
            )
            return
        for batch_id in batch_ids:
            next_trigger_time = time.monotonic() + interval
            self.ledger.append(_build_ledger_rows(read_batch(batch_id)), batch_id)
            time.sleep(max(next_trigger_time - time.monotonic(), 0))


def _plan_batch_ranges(
    pending: DataFrame, partition_limit: int, first_batch_id: int
) -> DataFrame:
    indexed = with_prefix_sums(pending, ["partition_no", "seq"], place="1")
    partition_starts = F.broadcast(
        summarize(indexed, "partition_no", start="min(place)")
    )
    batch_id_expr = f"{first_batch_id} + (place - start) DIV {partition_limit}"
    batched = project(
        indexed.join(partition_starts, "partition_no"), "*", batch_id=batch_id_expr
    )
    return summarize(
        batched,
        "batch_id",
        "partition_no",
        first="min(seq)",
        last="max(seq)",
        records="count(*)",
    )


def _with_batch_ids(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``batch_id`` using a binned range join on ``ranges``, dropping unmatched records.

    Each range uses the next power of 16 above its width as its bin size, so it overlaps one or two bins.
    Each record probes one bin per bin size, so it has few candidate ranges regardless of gaps in ``seq``.
    """
    sized_ranges = project(
        ranges, "*", grid="least(4 * length(hex(try_subtract(last, first))), 63)"
    )
    bins_expr = "explode(sequence(shiftright(first, grid), shiftright(last, grid)))"
    binned_ranges = project(
        sized_ranges,
        "batch_id",
        "first",
        "last",
        "grid",
        owner="partition_no",
        cell=bins_expr,
    )
    bin_shifts = ", ".join(
        str(shift) for (shift,) in sized_ranges.select("grid").distinct().collect()
    )
    probes = project(records, "*", probed=f"explode(array({bin_shifts}))")
    condition = "owner = partition_no AND grid = probed AND cell = shiftright(seq, probed) AND seq BETWEEN first AND last"
    joined = Lookup(binned_ranges, estimate_size_bytes(binned_ranges)).attach(
        probes, condition
    )
    return joined.filter("batch_id IS NOT NULL").select(*records.columns, "batch_id")


@contextmanager
def _stage_batches(
    records: DataFrame, largest: int
) -> Iterator[Callable[[int], DataFrame]]:
    """Stage batches of up to ``largest`` records, yield a reader by batch ID, and clean up on exit."""
    spark = records.sparkSession
    schema = records.schema
    folder = allocate_scratch_path(spark, "batches")

    def read_batch(batch_id: int) -> DataFrame:
        reader = spark.read.schema(schema).option("basePath", folder)
        return compact_partitions(
            reader.parquet(f"{folder}/batch_id={batch_id}"), largest
        )

    salt = F.expr(f"pmod(xxhash64(seq), {1 + largest // ROWS_PER_TASK})")
    try:
        records.repartition("batch_id", salt).write.parquet(
            folder, partitionBy="batch_id"
        )
        yield read_batch
    finally:
        delete_managed_folder(spark, folder)


def _build_ledger_rows(records: DataFrame) -> DataFrame:
    """Aggregate a batch per partition. Uses the ``batch_id`` column, as a literal would force codegen per batch."""
    measures = {
        "records": "count(*)",
        "first_seq": "min(seq)",
        "next_seq": "max(seq) + 1",
        "amount": total("worth"),
    }
    return summarize(
        validate_feeds({"payment": records}), "batch_id", "partition_no", **measures
    )
