"""Streaming order revenue: overall, per category and per province."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import cached, run_in_parallel, project
from tillstream.functions.amounts import TOTAL_TYPE
from tillstream.operators.decode import check_orders
from tillstream.operators.ip_ranges import AddressRules
from tillstream.reports.store_entries import (
    PROVINCE_REVENUE_KEY,
    REVENUE_COUNTER_KEYS,
    compute_initial_totals,
    build_revenue_entries_from_aggregates,
    preaggregate_revenue,
)
from tillstream.sinks.keyed_store import KeyedStore, ParquetStore, PublishedTotals
from tillstream.sinks.quarantine import (
    open_quarantine_table,
    split_rejects,
    with_reject_column,
)
from tillstream.streaming.job import ForeachBatchJob


class OrderRevenue(ForeachBatchJob):
    """Geolocate orders by IP address and maintain running revenue totals in the keyed store.

    Each batch is decoded, geolocated and aggregated in one pass. Invalid records are quarantined. The job can be
    restarted with updated ``rules``: existing totals are preserved and the new rules apply only to later orders.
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
        self.store = store or ParquetStore(spark, f"{output}/store")
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")
        self.totals = PublishedTotals(
            spark, f"{output}/totals", self.store, f"value {TOTAL_TYPE}, orders bigint"
        )

    def open(self, snapshot: DataFrame) -> None:
        """Initialize revenue from a snapshot of a previous consumer's store. Call before the first run."""
        self.totals.open(
            project(
                compute_initial_totals(snapshot, *REVENUE_COUNTER_KEYS), "*", orders="0"
            )
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        orders = with_reject_column(check_orders(records), "ip_num", "kind", "fee")
        with cached(preaggregate_revenue(orders, self.rules, "reject")) as aggregates:
            batch = split_rejects(aggregates, "order")
            outputs = [
                (self._count, batch.valid),
                (self.quarantine.append, batch.rejected),
            ]
            writes = [
                partial(write, df, batch_id) for write, df in outputs if df is not None
            ]
            run_in_parallel(self.spark, writes)

    def _count(self, aggregates: DataFrame, batch_id: int) -> None:
        self.totals.add(
            build_revenue_entries_from_aggregates(aggregates), batch_id, cache=False
        )

    def result(self) -> DataFrame:
        return self.totals.entries()

    def provinces(self) -> DataFrame:
        """Return the running order count and revenue per province."""
        entries = self.totals.table.current().filter(
            f"store_key = '{PROVINCE_REVENUE_KEY}'"
        )
        return project(entries, province="field", orders="orders", amount="value")
