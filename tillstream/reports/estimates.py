"""Approximate distinct counts and quantiles using mergeable sketches that stay small as the data grows."""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize, union_all
from tillstream.functions.amounts import AMOUNT_TYPE
from tillstream.functions.times import utc_date
from tillstream.operators.ip_ranges import AddressRules, with_address_province

# 2^14 HyperLogLog registers take 16 KiB at most and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096

DAILY_PHONE_SCHEMA = "day string, payments bigint, sketch binary"


def _distinct_sketch_expr(value_expr: str) -> str:
    """Build a SQL aggregate for a HyperLogLog sketch. Values are hashed so that empty strings count too."""
    return f"hll_sketch_agg(xxhash64({value_expr}), {HLL_LG_CONFIG_K})"


def build_daily_phone_sketches(payments: DataFrame) -> DataFrame:
    """Return one storable row per day with the payment count and a sketch of distinct phones."""
    return summarize(
        payments.filter("phone IS NOT NULL"),
        "day",
        payments="count(*)",
        sketch=_distinct_sketch_expr("phone"),
    )


def estimate_active_phones(sketches: DataFrame) -> DataFrame:
    """Estimate distinct paying phones per day and month. A day may have sketches from several loads."""
    period_sketches = union_all(
        [
            project(sketches, "*", grain="'day'", period="day"),
            project(sketches, "*", grain="'month'", period="substr(day, 1, 7)"),
        ]
    )
    return summarize(
        period_sketches,
        "grain",
        "period",
        payments="sum(payments)",
        phones="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(payments))",
    )


def estimate_rolling_addresses(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Count orders and estimate distinct IP addresses per province over the trailing seven days."""
    daily_sketches = summarize(
        with_address_province(orders, rules),
        "province",
        f"{utc_date('arrived_at')} AS day",
        orders="count(*)",
        sketch=_distinct_sketch_expr("ip_num"),
    )
    rolling_counts = summarize(
        project(daily_sketches, "*", age="explode(sequence(0, 6))"),
        "province",
        "date_add(day, age) AS day",
        has_orders="min(age) = 0",
        orders_7d="sum(orders)",
        addresses_7d="least(hll_sketch_estimate(hll_union_agg(sketch)), sum(orders))",
    )
    return rolling_counts.filter("has_orders").drop("has_orders")


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate median, p90 and p99 of the fee per category.

    Fees are scaled by 10,000 and sketched as integers, so each estimate is exactly one of the input fees.
    """
    category_stats = summarize(
        orders,
        "kind",
        orders="count(*)",
        min_fee="min(fee)",
        max_fee="max(fee)",
        sketch=f"kll_sketch_agg_bigint(bigint(fee * 10000), {QUANTILE_SKETCH_SIZE})",
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, 0.{percentile}D) * 0.0001 AS {AMOUNT_TYPE})"
        f" AS p{percentile}_fee"
        for percentile in (50, 90, 99)
    )
    return project(
        category_stats, "kind", "orders", "min_fee", *quantile_exprs, "max_fee"
    )
