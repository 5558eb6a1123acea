"""Recharge time series.

Lookback metrics are computed by replicating each time bucket to the later buckets that depend
on it. The feed is decoded once, and the series is never sorted in a single task.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.functions.times import DAY, MINUTE, WEEK, bucket_number, add_seconds
from tillstream.reports.recharge import hourly_flow

_MINUTES_PER_DAY = DAY // MINUTE
_MOVING_AVERAGE_MINUTES = 15


def minute_trend(messages: DataFrame) -> DataFrame:
    """Return a per-minute series for each day with messages, zero-filling missing minutes for charting.

    ``avg_orders_15`` is the 15-minute moving average of the recharge count and can span midnight.
    ``day_orders`` is the cumulative recharge count since the start of the day.
    """
    lookback = _MOVING_AVERAGE_MINUTES - 1
    by_minute = summarize(
        messages,
        f"{bucket_number('request_minute', MINUTE)} AS minute",
        messages="count(*)",
        orders="sum(is_order)",
    )
    source_day = f"floor(minute / {_MINUTES_PER_DAY})"
    last_day = f"floor((minute + {lookback}) / {_MINUTES_PER_DAY})"
    by_day = summarize(
        project(by_minute, "*", day=f"explode(sequence({source_day}, {last_day}))"),
        "day",
        has_messages=f"bool_or(day = {source_day})",
        counted="collect_list(struct(minute, messages, orders))",
    ).filter("has_messages")
    all_minutes = (
        f"sequence(day * {_MINUTES_PER_DAY}, (day + 1) * {_MINUTES_PER_DAY} - 1)"
    )
    missing_minutes = f"""transform(
        array_except({all_minutes}, counted.minute),
        m -> named_struct('minute', m, 'messages', 0L, 'orders', 0L))"""
    zero_filled = by_day.selectExpr(
        "day", f"inline(concat(counted, {missing_minutes}))"
    )
    day_window = "PARTITION BY day ORDER BY minute"
    trend = project(
        zero_filled,
        "*",
        avg_orders_15=f"sum(orders) OVER ({day_window} RANGE {lookback} PRECEDING) / {_MOVING_AVERAGE_MINUTES}",
        day_orders=f"sum(if(day = {source_day}, orders, 0)) OVER ({day_window})",
    ).filter(f"day = {source_day}")
    minute_start = f"timestamp_seconds(minute * {MINUTE}) AS minute"
    return project(
        trend, minute_start, "messages", "orders", "avg_orders_15", "day_orders"
    )


def compare_week_over_week(messages: DataFrame) -> DataFrame:
    """Compare each hour's successful recharge amount with the same hour one day and one week earlier."""
    replicated = project(
        hourly_flow(messages), "*", age=f"explode(array(0, {DAY}, {WEEK}))"
    )
    by_hour = summarize(
        replicated,
        f"{add_seconds('hour', 'age')} AS hour",
        orders="max(if(age = 0, orders, NULL))",
        fee="max(if(age = 0, fee, NULL))",
        fee_day_before=f"max(if(age = {DAY}, fee, NULL))",
        fee_week_before=f"max(if(age = {WEEK}, fee, NULL))",
    ).filter("orders IS NOT NULL")
    change_expr = "try_divide(double(fee - fee_week_before), double(fee_week_before))"
    return project(by_hour, "*", week_change=change_expr)
