"""Streaming recharge metrics per province. Each job reads the province lookup once, at startup."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import project, summarize, union_all
from tillstream.functions.times import utc_date
from tillstream.operators.classify import (
    parse_gateway_messages,
    filter_recharges_with_province,
)
from tillstream.operators.lookup import Lookup
from tillstream.operators.provinces import with_province_name
from tillstream.reports.recharge import (
    FAIL_RATIO,
    SUCCESS_PCT,
    order_stats,
    get_top_provinces,
)
from tillstream.reports.recharge_health import MIN_ORDERS, high_failure_rate_predicate
from tillstream.sinks.tables import BatchTable
from tillstream.streaming.job import ForeachBatchJob, StatefulAggregationJob


class _ProvinceAggregate(StatefulAggregationJob):
    def __init__(self, spark: SparkSession, output: str, dictionary: Lookup):
        super().__init__(spark, output)
        self.dictionary = dictionary.pinned()

    def named_recharges(self, records: DataFrame) -> DataFrame:
        return with_province_name(
            filter_recharges_with_province(parse_gateway_messages(records)),
            self.dictionary,
        )


class HourlyFailures(_ProvinceAggregate):
    """Maintain a running count of failed recharges per province name and request hour."""

    KEYS = "province string, hour timestamp"
    VALUES = "fail_orders bigint"

    def aggregate(self, records: DataFrame) -> DataFrame:
        return summarize(
            self.named_recharges(records), "province", "hour", fail_orders="sum(failed)"
        )


class Leaderboard(_ProvinceAggregate):
    """Maintain cumulative metrics per province and refresh the top ten after each batch."""

    KEYS = "province string"
    VALUES = "orders bigint, fail_orders bigint, fail_ratio double, success_pct double"

    def __init__(self, spark: SparkSession, output: str, dictionary: Lookup):
        super().__init__(spark, output, dictionary)
        self.top_ten = BatchTable(
            spark,
            f"{output}/top_ten",
            "place int, province string, orders bigint, success_pct double",
        )

    def aggregate(self, records: DataFrame) -> DataFrame:
        counts = summarize(
            self.named_recharges(records),
            "province",
            orders="count(*)",
            fail_orders="sum(failed)",
        )
        return project(counts, "*", fail_ratio=FAIL_RATIO, success_pct=SUCCESS_PCT)

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        super().publish(updates, batch_id)
        self.top_ten.replace(get_top_provinces(self.table.current()), batch_id)

    def result(self) -> DataFrame:
        """Return all provinces, with a rank for those currently in the top ten."""
        ranks = self.top_ten.read().select("province", "place")
        return self.table.current().join(ranks, "province", "left")


class FailureAlerts(_ProvinceAggregate):
    """Alert when at least half of a province code's recharges fail in a one-hour window sliding every 15 minutes.

    An alert is retracted when later records bring the window's failure rate back below the threshold.
    """

    KEYS = "province_code string, window_start timestamp"
    VALUES = "province string, orders bigint, fail_orders bigint"

    def aggregate(self, records: DataFrame) -> DataFrame:
        windows = summarize(
            filter_recharges_with_province(parse_gateway_messages(records)),
            "province_code",
            "window(request_minute, '60 minutes', '15 minutes')",
            orders="count(*)",
            fail_orders="sum(failed)",
        )
        # Counts only increase, so a window below MIN_ORDERS has no alert to retract.
        return windows.filter(f"orders >= {MIN_ORDERS}")

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        alerts = project(
            with_province_name(updates, self.dictionary),
            "*",
            window_start="window.start",
            removed=f"NOT ({high_failure_rate_predicate()})",
        )
        healthy_windows = alerts.filter("removed")
        retractions = project(self.table.matching(healthy_windows), "*", removed="true")
        super().publish(
            union_all([alerts.filter("NOT removed"), retractions]), batch_id
        )

    def result(self) -> DataFrame:
        columns = ("province_code", "province", "window_start", "orders", "fail_orders")
        return self.table.current().select(*columns)


class ArrivalDayStats(ForeachBatchJob):
    """Write province statistics per arrival day to an append-only table.

    Late records are counted on the day they arrive.
    """

    def __init__(self, spark: SparkSession, output: str, dictionary: Lookup):
        super().__init__(spark, output)
        self.dictionary = dictionary.pinned()
        self.report = BatchTable(
            spark,
            f"{output}/order_stats",
            "batch_day date, province string, orders bigint, fail_ratio double, fail_orders bigint",
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        messages = project(
            parse_gateway_messages(records), "*", batch_day=utc_date("arrived_at")
        )
        self.report.append(
            order_stats(messages, self.dictionary, "batch_day"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the statistics per arrival day and province, aggregated across batches."""
        daily_counts = summarize(
            self.report.read(),
            "batch_day",
            "province",
            orders="sum(orders)",
            fail_orders="sum(fail_orders)",
        )
        return project(
            daily_counts,
            "* EXCEPT (fail_orders)",
            f"{FAIL_RATIO} AS fail_ratio",
            "fail_orders",
        )
