"""Compaction and rollup jobs that limit table growth while preserving totals.

Aggregated rows replace the originals atomically. An interrupted job leaves the table unchanged,
and rerunning a completed job has no further effect.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import project, summarize
from tillstream.functions.amounts import TOTAL_TYPE, total
from tillstream.functions.times import (
    DAY,
    HOUR,
    bucket_start,
    timestamp_literal,
    utc_date,
)
from tillstream.jobs.loads import IncrementalTable
from tillstream.operators.classify import parse_gateway_messages
from tillstream.reports.recharge import hourly_flow
from tillstream.sinks.tables import BatchTable

_DAY_MICROS = DAY * 1_000_000


class HourlyDeltas:
    """Hourly order and fee deltas per arrival day. Late records add further rows for the same hour.

    Batch IDs are the latest arrival time covered, in microseconds, so a day can span multiple loads.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"batch_day date, hour timestamp, orders bigint, fee {TOTAL_TYPE}, merged_rows bigint"
        self.table = BatchTable(spark, output, schema)

    def load(self, records: DataFrame) -> None:
        """Append deltas for gateway records that arrived after the high-water mark of earlier loads."""
        if (high_water_mark := self.table.last_batch()) is not None:
            records = records.filter(
                f"arrived_at > timestamp_micros({high_water_mark})"
            )
        first_us, last_us = records.selectExpr(
            "unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))"
        ).first()
        if last_us is not None:
            messages = project(
                parse_gateway_messages(records), "*", batch_day=utc_date("arrived_at")
            )
            batch_id_expr = (
                f"least({last_us}L, (unix_date(batch_day) + 1) * {_DAY_MICROS} - 1)"
            )
            deltas = project(
                hourly_flow(messages, "batch_day"),
                "*",
                merged_rows="1",
                batch_id=batch_id_expr,
            )
            self.table.append(deltas, last_us, first=first_us)

    def compact(self, through: date) -> None:
        """Compact batches up to and including ``through`` into one row per hour, dated ``through``."""
        cutoff_us = ((through - date(1970, 1, 1)).days + 1) * _DAY_MICROS - 1

        def aggregate_by_hour(rows: DataFrame) -> DataFrame:
            return summarize(
                _aggregate_daily_deltas(rows),
                "hour",
                batch_day=f"DATE '{through}'",
                batch_id=str(cutoff_us),
                orders="sum(orders)",
                fee=total("fee"),
                merged_rows="sum(merged_rows)",
            )

        self.table.rewrite(aggregate_by_hour, through=cutoff_us)

    def read(self) -> DataFrame:
        """Return the stored deltas, each with the number of original rows merged into it."""
        return _aggregate_daily_deltas(self.table.read())


def _aggregate_daily_deltas(rows: DataFrame) -> DataFrame:
    return summarize(
        rows,
        "batch_day",
        "hour",
        orders="sum(orders)",
        fee=total("fee"),
        merged_rows="max(merged_rows)",
    )


class MessageCounters(IncrementalTable):
    """Per-minute message counts, rolled up into hourly and then daily buckets as they age."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = BatchTable(
            spark, output, "grain string, bucket_start timestamp, messages bigint"
        )

    def apply(self, records: DataFrame, load_id: int) -> None:
        """Append per-minute counts of gateway records. Repeating a load is a no-op."""
        minute_counts = summarize(
            parse_gateway_messages(records),
            "request_minute AS bucket_start",
            messages="count(*)",
        )
        self.table.append(project(minute_counts, "*", grain="'minute'"), load_id)

    def apply_retention(self, hours_from: datetime, minutes_from: datetime) -> None:
        """Roll up counts to daily grain before ``hours_from`` and hourly grain from then until ``minutes_from``."""
        grain_expr = f"""CASE
            WHEN grain = 'day' OR bucket_start < {timestamp_literal(hours_from)} THEN 'day'
            WHEN grain = 'hour' OR bucket_start < {timestamp_literal(minutes_from)} THEN 'hour'
            ELSE 'minute'
        END"""
        bucket_start_expr = f"""CASE grain
            WHEN 'day' THEN {bucket_start("bucket_start", DAY)}
            WHEN 'hour' THEN {bucket_start("bucket_start", HOUR)}
            ELSE bucket_start
        END AS bucket_start"""

        def roll_up(rows: DataFrame) -> DataFrame:
            with_target_grain = project(rows, "* EXCEPT (grain)", grain=grain_expr)
            return summarize(
                with_target_grain,
                "grain",
                bucket_start_expr,
                messages="sum(messages)",
                batch_id="max(batch_id)",
            )

        self.table.rewrite(roll_up)

    def read(self) -> DataFrame:
        """Return the total message count for each bucket."""
        return summarize(
            self.table.read(), "grain", "bucket_start", messages="sum(messages)"
        )
