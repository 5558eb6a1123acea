"""Streaming payment jobs: daily totals and monthly metrics per phone."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import storage
from tillstream.frames import cached, project, summarize, union_all
from tillstream.functions.amounts import TOTAL_TYPE, as_total
from tillstream.operators.decode import check_payments
from tillstream.operators.recurrence import (
    count_payments_by_key,
    compute_monthly_recurrence,
)
from tillstream.reports import store_entries
from tillstream.sinks.keyed_store import KeyedStore, ParquetStore
from tillstream.sinks.quarantine import (
    open_quarantine_table,
    screened,
    split_rejects,
    store_entries_to_quarantine_rows,
    with_reject_column,
)
from tillstream.sinks.tables import INITIAL_BATCH_ID, KeyedTable
from tillstream.streaming.job import (
    ForeachBatchJob,
    RunOptions,
    StreamJob,
    start_aggregation_query,
    require_matching_progress,
)

# Stored state is sorted by this key, so a small batch reads only the shards that contain its phones.
_SHARD_KEY_EXPR = "concat(month, '/', pmod(hash(phone), 256))"


class PaymentTotals(StreamJob):
    """Maintain daily totals and each phone's monthly mean and count in the keyed store.

    There is one sum per phone and month, too many to scan per batch, so they are kept in Spark's
    state store, which accesses only the keys in each batch. Invalid records pass through the same
    aggregation under separate keys, so the feed is read only once.
    """

    def __init__(
        self, spark: SparkSession, output: str, store: KeyedStore | None = None
    ):
        super().__init__(spark, output)
        self.store = store or ParquetStore(spark, f"{output}/store")
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")
        self.opening = KeyedTable(
            spark,
            f"{output}/opening",
            "store_key string, day string",
            f"amount {TOTAL_TYPE}, cnt bigint",
            "store_key",
        )
        self._counting_marker = f"{output}/counting"

    def open(self, snapshot: DataFrame) -> None:
        """Initialize and publish totals from a store snapshot, in which 'money' must be the mean.

        This is a no-op once a snapshot has been loaded or a payment has been counted.
        """
        if self.opening.holds(INITIAL_BATCH_ID) or storage.glob_paths(
            self.spark, self._counting_marker
        ):
            return
        days = store_entries.compute_initial_totals(
            snapshot, store_entries.DAILY_PAYMENTS_KEY
        )
        phones = store_entries.parse_initial_phone_state(snapshot).filter(
            "reason IS NULL"
        )
        sums = [
            project(days, "*", day="field", amount="value"),
            project(phones, "*", amount=as_total("money * cnt")),
        ]
        with cached(union_all(sums)) as initial_totals:
            # Write to the store first, so both writes are retried after a crash between them.
            self.store.upsert(store_entries.build_payment_entries(initial_totals))
            self.opening.upsert(initial_totals, INITIAL_BATCH_ID)

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        require_matching_progress(self, options)
        payments = with_reject_column(
            check_payments(records), "phone", "month", "day", "money"
        )
        sums = store_entries.aggregate_payments(payments, "reject")
        yield start_aggregation_query(
            sums, self._publish, options, "sums", large_state=True
        )

    def _publish(self, updates: DataFrame, batch_id: int) -> None:
        batch = split_rejects(updates, "payment")
        if batch.rejected is not None:
            self.quarantine.append(batch.rejected, batch_id)
        if (sums := batch.valid) is not None:
            storage.make_folder(self.spark, self._counting_marker)
            if self.opening.holds(INITIAL_BATCH_ID):
                combined = union_all([sums, self.opening.matching(sums)])
                sums = summarize(
                    combined, "store_key", "day", amount="sum(amount)", cnt="sum(cnt)"
                )
            self.store.upsert(store_entries.build_payment_entries(sums))

    def result(self) -> DataFrame:
        """Return the store's entries. Requires a ``ParquetStore``."""
        return _read_store(self.store)


class MonthlyRecurrence(ForeachBatchJob):
    """Maintain each phone's order-dependent monthly metric across batches.

    A phone's payments must arrive in ascending ``seq`` order across batches, or the job fails. Each batch
    reads and updates the stored state only for its own phones and months. Unlike a per-key stateful
    function, this avoids the skew of sending all payments for a hot key to one task.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")
        self.figures = KeyedTable(
            spark,
            f"{output}/figures",
            "shard string, month string, phone string",
            "money double, cnt bigint, last_seq bigint",
            cluster_by="shard",
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        with screened(
            check_payments(records), "payment", "month", "phone", "money"
        ) as batch:
            if batch.rejected is not None:
                self.quarantine.append(batch.rejected, batch_id)
            if batch.valid is not None:
                self.count(batch.valid, batch_id)

    def count(self, payments: DataFrame, batch_id: int) -> None:
        """Apply a batch of cached payments, unless it is a replay."""
        if self.figures.holds(batch_id):
            return
        with (
            cached(
                project(count_payments_by_key(payments), "*", shard=_SHARD_KEY_EXPR)
            ) as key_counts,
            cached(self.figures.matching(key_counts)) as previous_state,
        ):
            updated_state = compute_monthly_recurrence(
                payments, previous_state, sizes=key_counts, check_order=True
            )
            self.figures.upsert(
                project(updated_state, "*", shard=_SHARD_KEY_EXPR), batch_id
            )

    def result(self) -> DataFrame:
        return self.figures.current().select("month", "phone", "money", "cnt")


class PublishedMonthlyRecurrence(MonthlyRecurrence):
    """Maintain each phone's order-dependent monthly metric in the keyed store."""

    def __init__(
        self, spark: SparkSession, output: str, store: KeyedStore | None = None
    ):
        super().__init__(spark, output)
        self.store = store or ParquetStore(spark, f"{output}/store")

    def open(self, snapshot: DataFrame) -> None:
        """Initialize state from a store snapshot, quarantining invalid keys. Call before the first run."""
        if self.figures.holds(INITIAL_BATCH_ID + 1):
            return
        with cached(store_entries.parse_initial_phone_state(snapshot)) as phones:
            self.quarantine.append(
                store_entries_to_quarantine_rows(phones), INITIAL_BATCH_ID
            )
            initial_state = project(
                phones.filter("reason IS NULL"),
                "*",
                month="''",
                phone="store_key",
                last_seq="NULL",
            )
            self.figures.upsert(
                project(initial_state, "*", shard=_SHARD_KEY_EXPR), INITIAL_BATCH_ID
            )
        self._publish(INITIAL_BATCH_ID)

    def count(self, payments: DataFrame, batch_id: int) -> None:
        super().count(store_entries.with_phone_store_key(payments), batch_id)
        self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        self.store.upsert(
            store_entries.build_recurrence_entries(self.figures.changed_by(batch_id))
        )

    def result(self) -> DataFrame:
        """Read this job's entries from the store. Requires a ``ParquetStore``."""
        job_entries = store_entries.build_recurrence_entries(self.figures.current())
        return _read_store(self.store).join(job_entries, ["store_key", "field"], "semi")


def _read_store(store: KeyedStore) -> DataFrame:
    if not isinstance(store, ParquetStore):
        raise TypeError("only a store in a folder can be read back")
    return store.read("double")
