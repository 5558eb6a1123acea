"""Forecast next week's successful top-ups by province and hour for capacity planning."""

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.functions.times import (
    HOUR,
    bucket_number,
    timestamp_literal,
    add_seconds,
)
from tillstream.operators.lookup import Lookup
from tillstream.reports.recharge import aggregate_outcomes_by_province
from tillstream.storage import materialize

WEEK_HOURS = 168
# Successful order count at which a province's hourly profile has the same weight as the network-wide prior.
SEASONALITY_PRIOR_ORDERS = 2000
# Fraction of a typical day's successful orders required for a day to count as fully observed.
FULL_DAY_SHARE = 0.5


def forecast_week(
    messages: DataFrame, province_lookup: Lookup, start: datetime
) -> DataFrame:
    """Return forecast and actual orders for the 168 hours from ``start``, which must be on an hour boundary.

    The forecast is the product of the province's mean daily volume over all history, the network-wide
    day-of-week factor, and the hour's share of daily volume. The hourly share is shrunk toward the network's
    for small provinces and approaches the province's own for large ones. The forecast uses only data from
    before ``start``.
    """
    step_expr = f"{bucket_number('hour', HOUR)} - {bucket_number(timestamp_literal(start), HOUR)}"
    successes = aggregate_outcomes_by_province(
        messages.filter("success = 1"), province_lookup, "hour"
    )
    hourly_orders = materialize(
        project(successes, "province", "orders", step=step_expr)
    )
    history = project(
        hourly_orders.filter("step < 0"),
        "province",
        "orders",
        day="floor(step / 24)",
        step=f"pmod(step, {WEEK_HOURS})",
    )
    hourly_sums_sql = ", ".join(
        f"sum(if(step % 24 = {hour}, orders, 0))" for hour in range(24)
    )
    province_totals = summarize(
        history, "province", volume="sum(orders)", by_hour=f"array({hourly_sums_sql})"
    )
    forecast_grid = project(
        province_totals, "*", step=f"explode(sequence(0, {WEEK_HOURS - 1}))"
    )
    day_shares = _day_shares(history)
    hour_shares = _hour_shares(history)
    hour_share_expr = f"""(by_hour[step % 24] + {SEASONALITY_PRIOR_ORDERS} * {hour_shares}[step % 24])
        / (volume + {SEASONALITY_PRIOR_ORDERS})"""
    return project(
        forecast_grid.join(hourly_orders, ["province", "step"], "left"),
        "province",
        hour=add_seconds(timestamp_literal(start), f"step * {HOUR}"),
        actual_orders="coalesce(orders, 0)",
        forecast_orders=f"volume * {day_shares}[int(step / 24)] * {hour_share_expr}",
    )


def _day_shares(history: DataFrame) -> str:
    """Return a SQL array of the next seven days' expected volumes, as fractions of total historical volume.

    Sparse days count as partially observed, so a few records with bad timestamps barely extend the
    observation period. Typical daily volume is an order-weighted mean, so such days barely affect it either.
    """
    daily_orders = summarize(history, "day", orders="sum(orders)")
    typical_volume = daily_orders.selectExpr(
        "nvl(sum(CAST(orders AS decimal(18)) * orders) / sum(orders), 1)"
    ).first()[0]
    full_day_threshold = math.ceil(FULL_DAY_SHARE * float(typical_volume))
    weekday_totals = summarize(
        daily_orders,
        "pmod(day, 7)",
        orders="sum(orders)",
        seen=f"sum(least(orders, {full_day_threshold})) / {full_day_threshold}",
    )
    stats_by_weekday = {
        weekday: (orders, observed_days)
        for weekday, orders, observed_days in sorted(weekday_totals.collect())
    }
    overall_stats = tuple(map(sum, zip(*stats_by_weekday.values()))) or (1, 1)
    forecast_day_stats = (
        stats_by_weekday.get(weekday, overall_stats) for weekday in range(7)
    )
    return _sql_array(
        orders / observed_days / overall_stats[0]
        for orders, observed_days in forecast_day_stats
    )


def _hour_shares(history: DataFrame) -> str:
    """Return a SQL array of the 24 smoothed network-wide hourly shares, indexed from the forecast start hour."""
    hourly_sums = [
        F.expr(f"sum(if(step % 24 = {hour}, orders, 0))") for hour in range(24)
    ]
    smoothed_counts = [1 + (count or 0) for count in history.agg(*hourly_sums).first()]
    return _sql_array(count / sum(smoothed_counts) for count in smoothed_counts)


def _sql_array(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"
