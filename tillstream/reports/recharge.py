"""Core recharge metrics, computed from classified gateway messages.

Province reports aggregate by code before looking up names, so the join processes only a few rows
per code and high-volume provinces do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import alias_expressions, project, summarize
from tillstream.functions.amounts import rounded_percent, rounded_ratio, total
from tillstream.operators.classify import (
    filter_recharges_with_province,
    filter_recharges,
)
from tillstream.operators.lookup import Lookup
from tillstream.operators.provinces import with_province_name

FAIL_RATIO = rounded_ratio("fail_orders", "orders")
SUCCESS_PCT = rounded_percent("orders - fail_orders", "orders")
MESSAGE_AGGS = {
    "fee": total("fee"),
    **{flag: f"sum({flag})" for flag in ("is_order", "success", "failed")},
}

_OUTCOME_AGGS = {
    "orders": "sum(is_order)",
    "fail_orders": "sum(failed)",
    "fee": total("fee"),
}
_OUTCOME_MERGE_AGGS = {
    "orders": "sum(orders)",
    "fail_orders": "sum(fail_orders)",
    "fee": total("fee"),
}


def totals(messages: DataFrame) -> DataFrame:
    """Return one row with the amount and count of successful recharges and the total recharge count."""
    return summarize(
        messages,
        payment_sum=total("fee"),
        success_count="count_if(success = 1)",
        order_count="count_if(is_order = 1)",
    )


def count_messages_per_minute(messages: DataFrame) -> DataFrame:
    """Count gateway messages across all services per request minute (yyyyMMddHHmm)."""
    return summarize(messages, "minute", messages="count(*)")


def preaggregate_hourly(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages by hour and province code. Hourly and province reports also accept the result."""
    return summarize(messages, "hour", "province_code", **MESSAGE_AGGS)


def hourly_flow(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the success count and amount per request hour, or zeros if it has messages but no successes."""
    return summarize(messages, *keys, "hour", orders="sum(success)", fee=total("fee"))


def aggregate_outcomes_by_code(messages: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``orders``, ``fail_orders`` and ``fee`` by non-empty province code and ``keys``."""
    return summarize(
        filter_recharges_with_province(messages),
        "province_code",
        *keys,
        **_OUTCOME_AGGS,
    )


def aggregate_outcomes_by_province(
    messages: DataFrame, province_lookup: Lookup, *keys: str
) -> DataFrame:
    """Aggregate outcomes by province name and ``keys``. Codes sharing a name merge; unknown codes map to ''."""
    by_code = with_province_name(
        aggregate_outcomes_by_code(messages, *keys), province_lookup
    )
    return summarize(by_code, *keys, "province", **_OUTCOME_MERGE_AGGS)


def count_hourly_failures(messages: DataFrame, province_lookup: Lookup) -> DataFrame:
    """Count failed recharges per province code and request hour, returning 0 where all succeeded."""
    by_code = with_province_name(
        aggregate_outcomes_by_code(messages, "hour"), province_lookup
    )
    return by_code.select("province_code", "province", "hour", "fail_orders")


def order_stats(messages: DataFrame, province_lookup: Lookup, *keys: str) -> DataFrame:
    """Return the recharge count, failure count and failure ratio (to one decimal place) per province."""
    outcomes = aggregate_outcomes_by_province(messages, province_lookup, *keys)
    return project(
        outcomes,
        *keys,
        "province",
        "orders",
        fail_ratio=FAIL_RATIO,
        fail_orders="fail_orders",
    )


def get_top_provinces(outcomes: DataFrame, places: int = 10) -> DataFrame:
    """Return the top provinces by order count with their success rates, breaking ties by name."""
    top_provinces = outcomes.orderBy(F.desc("orders"), "province").limit(places)
    entry_expr = (
        f"struct(-orders AS behind, province, orders, {SUCCESS_PCT} AS success_pct)"
    )
    sorted_entries = summarize(
        top_provinces, entries=f"sort_array(collect_list({entry_expr}))"
    )
    ranked = sorted_entries.selectExpr("posexplode(entries) AS (ahead, entry)")
    return ranked.selectExpr("ahead + 1 AS place", "entry.* EXCEPT (behind)")


def rank_provinces_daily(
    messages: DataFrame, province_lookup: Lookup, places: int = 10
) -> DataFrame:
    """Return each day's top provinces by order count with their previous-day rank, even if outside the top N."""
    ranked = project(
        aggregate_outcomes_by_province(messages, province_lookup, "day"),
        "*",
        place="row_number() OVER (PARTITION BY day ORDER BY orders DESC, province)",
    )
    previous_day_window = (
        "PARTITION BY province ORDER BY day RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return project(
        ranked,
        "day",
        "province",
        "place",
        previous_place=f"max(place) OVER ({previous_day_window})",
        orders="orders",
        success_pct=SUCCESS_PCT,
    ).filter(f"place <= {places}")


def build_recharge_rollup(messages: DataFrame, province_lookup: Lookup) -> DataFrame:
    """Aggregate all recharges by day and province, with subtotals for each and a grand total.

    Request IDs are prefixed with their date, so distinct ``requests`` counts are additive across days.
    They are computed only for the two daily grouping sets, which halves the shuffle of a full cube.
    """
    daily = (
        with_province_name(filter_recharges(messages), province_lookup)
        .groupingSets([["day", "province"], ["day"]], "day", "province")
        .agg(*alias_expressions(**_OUTCOME_AGGS, requests="count(DISTINCT request_id)"))
    )
    exploded = project(daily, "* EXCEPT (day)", day="explode(array(day, NULL))")
    rollup = summarize(
        exploded, "day", "province", **_OUTCOME_MERGE_AGGS, requests="sum(requests)"
    )
    level_expr = """CASE
        WHEN day IS NOT NULL AND province IS NOT NULL THEN 'day_province'
        WHEN day IS NOT NULL THEN 'day'
        WHEN province IS NOT NULL THEN 'province'
        ELSE 'total'
    END AS level"""
    return project(
        rollup,
        level_expr,
        "day",
        "province",
        "orders",
        "fail_orders",
        "requests",
        "fee",
    )


def compute_rename_restatement(
    messages: DataFrame, province_lookup: Lookup, name_updates: Lookup
) -> DataFrame:
    """Aggregate outcomes by province name before and after applying ``name_updates``."""
    with_old_name = with_province_name(
        aggregate_outcomes_by_code(messages), province_lookup, "old_province"
    )
    with_both_names = with_province_name(
        with_old_name, name_updates, "new_province", default="old_province"
    )
    return summarize(
        with_both_names, "old_province", "new_province", **_OUTCOME_MERGE_AGGS
    )


def find_unknown_codes(messages: DataFrame, province_lookup: Lookup) -> DataFrame:
    """Return province codes missing from the lookup, with their outcomes and first and last arrival times."""
    by_code = summarize(
        filter_recharges_with_province(messages),
        "province_code",
        **_OUTCOME_AGGS,
        first_seen="min(arrived_at)",
        last_seen="max(arrived_at)",
    )
    return (
        with_province_name(by_code, province_lookup)
        .filter("province = ''")
        .drop("province")
    )
