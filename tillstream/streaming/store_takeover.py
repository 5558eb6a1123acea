"""Migrate a previous consumer's counters for the recharge, payment and order feeds."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import run_in_parallel, project, summarize, union_all
from tillstream.operators.classify import classify_messages
from tillstream.operators.decode import check_orders, check_payments, check_recharges
from tillstream.operators.ip_ranges import AddressRules
from tillstream.operators.positions import filter_unconsumed
from tillstream.reports import store_entries
from tillstream.reports.store_entries import (
    COUNTER_KEYS,
    RECHARGE_TOTAL_FIELDS,
    RECHARGE_TOTALS_KEY,
)
from tillstream.sinks.keyed_store import KeyedStore, ParquetStore, PublishedTotals
from tillstream.sinks.quarantine import (
    open_quarantine_table,
    screened,
    store_entries_to_quarantine_rows,
)
from tillstream.sinks.tables import INITIAL_BATCH_ID, KeyedTable
from tillstream.streaming.job import ForeachBatchJob

_COUNTER_INPUT_COLUMNS = (
    "feed",
    "minute",
    "is_order",
    "success",
    "fee",
    "day",
    "money",
    "ip_num",
    "kind",
)


class StoreMigration(ForeachBatchJob):
    """Resume updating a previous consumer's counters from its offsets in the three feeds.

    Call ``open``, then run the job on the stream returned by ``new_records``. The initial values are trusted
    and counted exactly once, even across restarts. Other keys in the store are not modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: AddressRules,
        store: KeyedStore | None = None,
    ):
        super().__init__(spark, output)
        self.rules = rules
        self.totals = PublishedTotals(
            spark, f"{output}/totals", store or ParquetStore(spark, f"{output}/store")
        )
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")
        self.positions = KeyedTable(
            spark,
            f"{output}/positions",
            "topic string, partition_no bigint",
            "first_seq bigint, next_seq bigint",
        )

    def open(self, snapshot: DataFrame, offsets: DataFrame) -> None:
        """Initialize from a store snapshot and the offsets at which it was taken, unless already initialized."""
        invalid_entries = store_entries.parse_snapshot_amounts(
            snapshot, *COUNTER_KEYS
        ).filter("amount IS NULL")
        self.quarantine.append(
            store_entries_to_quarantine_rows(
                project(invalid_entries, "*", reason="'bad_amount'")
            ),
            INITIAL_BATCH_ID,
        )
        self.positions.upsert(
            project(offsets, "*", first_seq="next_seq").distinct(), INITIAL_BATCH_ID
        )
        field_expr = f"explode(array{tuple(RECHARGE_TOTAL_FIELDS.values())})"
        zero_totals = project(
            self.spark.range(1),
            store_key=f"'{RECHARGE_TOTALS_KEY}'",
            field=field_expr,
            value="'0'",
        )
        self.totals.open(
            store_entries.compute_initial_totals(
                union_all([snapshot, zero_totals]), *COUNTER_KEYS
            )
        )

    def new_records(self, topics: Mapping[str, DataFrame]) -> DataFrame:
        """Decode and union the three ``topics``, skipping records the previous consumer already processed."""
        starting_offsets = self.positions.current().filter("first_seq IS NOT NULL")
        unconsumed = filter_unconsumed(
            topics,
            project(starting_offsets, "topic", "partition_no", next_seq="first_seq"),
        )
        checked_by_feed = {
            "recharge": classify_messages(check_recharges(unconsumed["recharge"])).drop(
                "day"
            ),
            "payment": check_payments(unconsumed["payment"]),
            "order": check_orders(unconsumed["order"]),
        }
        return union_all(
            project(records, "*", feed=f"'{feed}'")
            for feed, records in checked_by_feed.items()
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        with screened(records, None, *_COUNTER_INPUT_COLUMNS) as batch:
            all_records = union_all(
                df
                for df in (batch.valid, batch.rejected, records.limit(0))
                if df is not None
            )
            writes = [
                (self._count, batch.valid),
                (self.quarantine.append, batch.rejected),
                (self._advance, all_records),
            ]
            run_in_parallel(
                self.spark,
                [
                    partial(write, df, batch_id)
                    for write, df in writes
                    if df is not None
                ],
            )

    def _count(self, records: DataFrame, batch_id: int) -> None:
        increments = [
            store_entries.build_recharge_entries(records.filter("feed = 'recharge'")),
            store_entries.build_daily_payment_entries(
                records.filter("feed = 'payment'")
            ),
            store_entries.build_revenue_entries(
                records.filter("feed = 'order'"), self.rules
            ),
        ]
        self.totals.add(union_all(increments), batch_id)

    def _advance(self, records: DataFrame, batch_id: int) -> None:
        def get_max_offsets(df: DataFrame) -> DataFrame:
            return summarize(
                df,
                "topic",
                "partition_no",
                first_seq="max(first_seq)",
                next_seq="max(next_seq)",
            )

        batch_offsets = project(
            records,
            "partition_no",
            topic="feed",
            first_seq="bigint(NULL)",
            next_seq="seq + 1",
        )
        self.positions.merge(get_max_offsets(batch_offsets), batch_id, get_max_offsets)

    def result(self) -> DataFrame:
        entries = self.totals.entries()
        return entries.filter(
            entries.store_key.isin(*COUNTER_KEYS) & entries.value.isNotNull()
        )
