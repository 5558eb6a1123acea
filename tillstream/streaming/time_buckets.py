"""Streaming recharge aggregates, bucketed by request time."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.frames import cached, run_in_parallel, project, summarize
from tillstream.functions.amounts import TOTAL_TYPE, total
from tillstream.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    timestamp_literal,
    month_start,
    add_seconds,
)
from tillstream.operators.classify import parse_gateway_messages, filter_recharges
from tillstream.reports.feed_quality import PAYLOAD_DIGEST
from tillstream.sinks.tables import BatchTable, KeyedTable
from tillstream.sources.topics import RECORD_SCHEMA
from tillstream.streaming.job import (
    ForeachBatchJob,
    StatefulAggregationJob,
    RunOptions,
    StreamJob,
    start_aggregation_query,
    require_matching_progress,
)


class HourlyTotals(StatefulAggregationJob):
    """Count messages, recharges and successes, and sum the successful amounts, per request hour."""

    KEYS = "hour timestamp"
    VALUES = f"messages bigint, order_count bigint, success_count bigint, payment_sum {TOTAL_TYPE}"

    def aggregate(self, records: DataFrame) -> DataFrame:
        return summarize(
            parse_gateway_messages(records),
            "hour",
            messages="count(*)",
            order_count="sum(is_order)",
            success_count="sum(success)",
            payment_sum=total("fee"),
        )


class CalendarBuckets(StatefulAggregationJob):
    """Count recharges and successes, and sum the successful amounts, per minute, hour, day and month."""

    KEYS = "grain string, bucket_start timestamp"
    VALUES = f"orders bigint, successes bigint, fee {TOTAL_TYPE}"

    def aggregate(self, records: DataFrame) -> DataFrame:
        buckets_expr = f"""stack(4,
            'minute', request_minute,
            'hour', hour,
            'day', {bucket_start("request_minute", DAY)},
            'month', {month_start("request_minute")}
        ) AS (grain, bucket_start)"""
        return summarize(
            filter_recharges(parse_gateway_messages(records)).selectExpr(
                "success", "fee", buckets_expr
            ),
            "grain",
            "bucket_start",
            orders="count(*)",
            successes="sum(success)",
            fee=total("fee"),
        )


class DeduplicatedHourlyFlow(StreamJob):
    """Compute the hourly flow, deduplicating by payload regardless of how late a duplicate arrives.

    Spark's state store retains a digest of every payload. An aggregation is used instead of
    ``dropDuplicates`` because it combines duplicates map-side before the shuffle, which avoids
    skew when a producer resends the same message in a loop.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.hours = KeyedTable(
            spark,
            f"{output}/hours",
            "hour timestamp",
            f"messages bigint, orders bigint, fee {TOTAL_TYPE}",
        )

    def start(
        self, records: DataFrame, options: RunOptions
    ) -> Iterator[StreamingQuery]:
        require_matching_progress(self, options)
        # In a streaming query, current_timestamp() is the micro-batch start time and is stable across replays.
        messages = project(
            parse_gateway_messages(records),
            "*",
            digest=PAYLOAD_DIGEST,
            batch="current_timestamp()",
        )
        distinct_payloads = summarize(
            messages,
            "digest",
            "hour",
            "success",
            "fee",
            is_new="min(batch) = max(batch)",
        )
        new_messages = distinct_payloads.filter("is_new").select(
            "hour", "success", "fee"
        )
        yield start_aggregation_query(
            new_messages, self._count, options, "payloads", large_state=True
        )

    def _count(self, messages: DataFrame, batch_id: int) -> None:
        increments = summarize(
            messages,
            "hour",
            messages="count(*)",
            orders="sum(success)",
            fee=total("fee"),
        )
        self.hours.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self.hours.current()


class FinalizedHourlyTotals(ForeachBatchJob):
    """Compute hourly totals that are finalized at the end of the hour plus a grace period.

    Records arriving at or after that cutoff are late. They are written to a side table and counted
    separately for the hour. Lateness depends only on a record's own arrival time, so neither batch
    boundaries nor clock skew in other records can close a window early.
    """

    def __init__(self, spark: SparkSession, output: str, grace_seconds: int = 2 * HOUR):
        super().__init__(spark, output)
        self._closes_at = add_seconds("hour", HOUR + grace_seconds)
        self.late = BatchTable(
            spark, f"{output}/late_records", f"hour timestamp, {RECORD_SCHEMA}"
        )
        self.hours = KeyedTable(
            spark,
            f"{output}/hours",
            "hour timestamp",
            f"orders bigint, fee {TOTAL_TYPE}, late_records bigint, late_fee {TOTAL_TYPE}",
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        is_late = f"arrived_at >= {self._closes_at}"
        messages = project(
            parse_gateway_messages(records),
            *("seq", "partition_no", "arrived_at", "hour", "success", "fee"),
            is_late=is_late,
            payload=f"if({is_late}, payload, NULL)",
        )
        with cached(messages):
            increments = summarize(
                messages,
                "hour",
                orders="count_if(success = 1 AND NOT is_late)",
                fee=total("fee", where="NOT is_late"),
                late_records="count_if(is_late)",
                late_fee=total("fee", where="is_late"),
            )
            late_records = messages.filter("is_late").hint("rebalance")
            run_in_parallel(
                self.spark,
                [
                    lambda: self.hours.add(increments, batch_id),
                    lambda: self.late.append(late_records, batch_id),
                ],
            )

    def result(self) -> DataFrame:
        """Return the totals for all hours, including those not yet finalized."""
        return self.hours.current()

    def final_hours(self, watermark: datetime) -> DataFrame:
        """Return the finalized hours, assuming all records that arrived before ``watermark`` are processed."""
        return self.result().filter(
            f"{self._closes_at} <= {timestamp_literal(watermark)}"
        )
