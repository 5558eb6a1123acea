"""Streaming recharge monitor: running totals, per-minute counts and three report tables."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import run_in_parallel, project, summarize, union_all
from tillstream.functions.amounts import TOTAL_TYPE, total
from tillstream.functions.times import hour_key
from tillstream.jobs.report_export import export_reports
from tillstream.operators.classify import classify_messages
from tillstream.operators.decode import check_recharges
from tillstream.operators.lookup import Lookup
from tillstream.reports import recharge, store_entries
from tillstream.sinks.database import Database
from tillstream.sinks.keyed_store import KeyedStore, ParquetStore, PublishedTotals
from tillstream.sinks.quarantine import open_quarantine_table, summed
from tillstream.sinks.tables import BatchTable
from tillstream.streaming.job import ForeachBatchJob

_GROUP_KEYS = ("minute", "hour", "province_code")


class RechargeMonitor(ForeachBatchJob):
    """Incrementally update the recharge totals, per-minute counts and report tables.

    Each batch is decoded once and pre-aggregated by minute and province code; all metrics derive from
    this small aggregate. Invalid records are quarantined, and totals and per-minute counts are written to
    ``store``. Per-batch failures, province statistics and hourly flow are appended to report tables, and
    also exported to ``database`` if provided. The ``dictionary`` lookup is read once, at startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: Lookup,
        store: KeyedStore | None = None,
        database: Database | None = None,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary.pinned()
        self.store = store or ParquetStore(spark, f"{output}/store")
        self.database = database
        self.quarantine = open_quarantine_table(spark, f"{output}/quarantine")
        self.counters = PublishedTotals(spark, f"{output}/counters", self.store)
        self.failures = BatchTable(
            spark,
            f"{output}/hourly_failures",
            "province_code string, province string, hour timestamp, fail_orders bigint",
        )
        self.order_stats = BatchTable(
            spark,
            f"{output}/order_stats",
            "province string, orders bigint, fail_ratio double, fail_orders bigint",
        )
        self.flow = BatchTable(
            spark,
            f"{output}/hourly_flow",
            f"hour timestamp, orders bigint, fee {TOTAL_TYPE}",
        )

    def open(self, snapshot: DataFrame) -> None:
        """Initialize the totals from a snapshot of a previous consumer's store. Call before the first run."""
        self.counters.open(
            store_entries.compute_initial_totals(
                snapshot, *store_entries.RECHARGE_COUNTER_KEYS
            )
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        with summed(
            classify_messages(check_recharges(records)),
            "recharge",
            _GROUP_KEYS,
            recharge.MESSAGE_AGGS,
        ) as batch:
            writes = (
                []
                if batch.valid is None
                else list(self._metric_writes(batch.valid, batch_id))
            )
            if batch.rejected is not None:
                writes.append(partial(self.quarantine.append, batch.rejected, batch_id))
            run_in_parallel(self.spark, writes)

    def _metric_writes(
        self, aggregates: DataFrame, batch_id: int
    ) -> Iterator[Callable[[], object]]:
        province_lookup = self.dictionary
        yield lambda: self.counters.add(
            store_entries.build_recharge_entries_from_aggregates(aggregates),
            batch_id,
            cache=False,
        )
        yield lambda: self.failures.append(
            recharge.count_hourly_failures(aggregates, province_lookup), batch_id
        )
        yield lambda: self.order_stats.append(
            recharge.order_stats(aggregates, province_lookup), batch_id
        )
        yield lambda: self.flow.append(recharge.hourly_flow(aggregates), batch_id)
        if self.database:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            yield partial(
                export_reports,
                aggregates,
                province_lookup,
                self.database,
                f"{query_id}#{batch_id}",
            )

    def result(self) -> DataFrame:
        """Return all five outputs, aggregated across batches, in long format (one row per value)."""
        counters = self.counters.entries()
        totals = summarize(
            counters.filter(f"store_key = '{store_entries.RECHARGE_TOTALS_KEY}'"),
            **{
                name: total("value", where=f"field = '{field}'")
                for name, field in store_entries.RECHARGE_TOTAL_FIELDS.items()
            },
        )
        minute_counts = project(
            counters.filter(f"store_key = '{store_entries.MESSAGES_PER_MINUTE_KEY}'"),
            period="field",
            messages="value",
        )
        period_expr = f"{hour_key('hour')} AS period"
        failures = summarize(
            self.failures.read(),
            "province_code",
            "province",
            period_expr,
            fail_orders="sum(fail_orders)",
        )
        stats = summarize(
            self.order_stats.read(),
            "province",
            orders="sum(orders)",
            fail_orders="sum(fail_orders)",
        )
        flow = summarize(
            self.flow.read(), period_expr, orders="sum(orders)", fee=total("fee")
        )
        return union_all(
            [
                _unpivot_report("recharge_totals", totals),
                _unpivot_report("messages_per_minute", minute_counts),
                _unpivot_report("province_hourly_failures", failures),
                _unpivot_report(
                    "province_order_stats",
                    project(stats, "*", fail_ratio=recharge.FAIL_RATIO),
                ),
                _unpivot_report("hourly_flow", flow),
            ]
        )


def _unpivot_report(metric: str, report: DataFrame) -> DataFrame:
    """Unpivot a report's measures into (field, value) rows, filling missing dimension columns with ''."""
    dimensions = ("province_code", "province", "period")
    measures = [
        f"'{name}', CAST({name} AS {TOTAL_TYPE})"
        for name in report.columns
        if name not in dimensions
    ]
    return report.selectExpr(
        f"'{metric}' AS metric",
        *(
            column if column in report.columns else f"'' AS {column}"
            for column in dimensions
        ),
        f"stack({len(measures)}, {', '.join(measures)}) AS (field, value)",
    )
