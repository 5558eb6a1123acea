"""Data quality checks on the feeds: invalid records, duplicates, late arrivals and schema drift.

``feeds`` maps a feed's name to its raw records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillstream.frames import (
    compute_once,
    alias_expressions,
    project,
    summarize,
    union_all,
)
from tillstream.functions.amounts import as_total, total
from tillstream.functions.json_objects import (
    field_types,
    is_single_object,
    parse_object,
)
from tillstream.functions.times import DAY, HOUR, MINUTE, WEEK, add_seconds, utc_date
from tillstream.operators.decode import (
    validate_feeds,
    rejected,
    filter_timestamped_payments,
)
from tillstream.operators.positions import filter_unconsumed

PAYLOAD_DIGEST = "unhex(sha2(payload, 256))"
LATENESS_THRESHOLDS = (2 * MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY, WEEK)


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        project(records, "*", feed=f"'{feed}'") for feed, records in feeds.items()
    )


def find_rejected_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every invalid record, unchanged, with its ``feed`` and the ``reason``."""
    return rejected(validate_feeds(feeds)).drop("worth")


def compute_control_totals(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute record, reject and duplicate counts, with amounts, per feed and arrival day.

    One shuffle yields both the daily totals and the first occurrence of every distinct payload, keyed
    by its SHA-256 digest. A day's duplicate count is its valid records minus its first occurrences.
    Duplicates are combined map-side before the shuffle, so they are never collected or sorted.
    """
    records = project(
        validate_feeds(feeds),
        "*",
        day=utc_date("arrived_at"),
        digest=f"if(reason IS NULL, {PAYLOAD_DIGEST}, NULL)",
    )
    groups = records.groupingSets(
        [["feed", "day"], ["feed", "digest"]], "feed", "day", "digest"
    ).agg(
        *alias_expressions(
            arrival_day=utc_date("min_by(arrived_at, seq)"),
            records="count(*)",
            rejected="count(reason)",
            amount="sum(worth)",
            worth="max(worth)",
        )
    )
    is_daily_total = "day IS NOT NULL"
    is_first_occurrence = "digest IS NOT NULL"
    amount = total("amount", where=is_daily_total)
    deduplicated_amount = total("worth", where=is_first_occurrence)
    return summarize(
        groups,
        "feed",
        "arrival_day",
        records=f"sum(if({is_daily_total}, records, 0))",
        rejected=f"sum(if({is_daily_total}, rejected, 0))",
        repeats=f"sum(if({is_daily_total}, records - rejected, 0)) - count_if({is_first_occurrence})",
        amount=amount,
        repeat_amount=as_total(f"{amount} - {deduplicated_amount}"),
    )


def profile_schema_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Report each feed's top-level JSON fields and types, and when they were first and last seen."""
    parsed = compute_once(_union_feeds(feeds), message=parse_object("payload"))
    objects = parsed.filter(is_single_object("payload", "message"))
    fields = objects.selectExpr(
        "feed", "arrived_at", f"inline({field_types('payload')})"
    )
    return summarize(
        fields,
        "feed",
        "field",
        "json_type",
        records="count(*)",
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )


def profile_lateness(
    messages: DataFrame,
    payments: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS,
) -> DataFrame:
    """Compute the record count and amount that each lateness threshold, in seconds, would drop."""
    records = union_all(
        [
            project(
                messages,
                "arrived_at",
                feed="'recharge'",
                due="request_minute",
                worth="fee",
            ),
            project(
                filter_timestamped_payments(payments),
                "arrived_at",
                feed="'payment'",
                due="paid_at",
                worth="money",
            ),
        ]
    )

    def late_stats_expr(seconds: int) -> str:
        is_late = f"arrived_at > {add_seconds('due', seconds)}"
        return f"""struct(
            {seconds} AS allowance_seconds,
            count_if({is_late}) AS late_records,
            count_if({is_late}) / count(*) AS late_share,
            {total("worth", where=is_late)} AS late_amount
        )"""

    late_stats = summarize(
        records, "feed", losses=f"array({', '.join(map(late_stats_expr, thresholds))})"
    )
    return late_stats.selectExpr("feed", "inline(losses)")


def consumer_lag(feeds: Mapping[str, DataFrame], offsets: DataFrame) -> DataFrame:
    """Compute the lag per partition for a consumer at ``offsets``; 0 where it is caught up."""
    tracked_partitions = project(
        offsets.filter(offsets.topic.isin(*feeds)), "partition_no", feed="topic"
    )
    backlog = union_all(
        [_union_feeds(filter_unconsumed(feeds, offsets)), tracked_partitions]
    )
    return summarize(
        backlog,
        "feed AS topic",
        "partition_no",
        records="count(seq)",
        payload_bytes="coalesce(sum(octet_length(payload)), 0)",
        oldest_arrival="min(arrived_at)",
        newest_arrival="max(arrived_at)",
    )
