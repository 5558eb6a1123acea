"""Shop revenue reports. Orders that match no IP address rule are assigned the province ''."""

from pyspark.sql import DataFrame

from tillstream.frames import alias_expressions, project, summarize, union_all
from tillstream.functions.amounts import as_total, total
from tillstream.functions.times import utc_date
from tillstream.operators.classify import filter_recharges
from tillstream.operators.ip_ranges import (
    AddressRules,
    join_address_gaps,
    with_address_province,
)
from tillstream.operators.lookup import Lookup
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.operators.provinces import with_province_name
from tillstream.storage import materialize

_ADDRESS_AGGS = {
    "orders": "sum(orders)",
    "addresses": "count(*)",
    "amount": total("amount"),
}


def compute_revenue(orders: DataFrame, *keys: str) -> DataFrame:
    """Return revenue grouped by ``keys``, or the grand total if no keys are given."""
    return summarize(orders, *keys, amount=total("fee"))


def compute_revenue_by_province(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Return revenue grouped by the province of the buyer's IP address."""
    return compute_revenue(with_address_province(orders, rules), "province")


def build_province_category_cube(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by province and category, including all subtotals."""
    cube = (
        with_address_province(orders, rules)
        .cube("province", "kind")
        .agg(
            *alias_expressions(
                orders="count(*)", buyers="count(DISTINCT buyer)", amount=total("fee")
            )
        )
    )
    level_expr = """CASE
        WHEN province IS NOT NULL AND kind IS NOT NULL THEN 'province_kind'
        WHEN province IS NOT NULL THEN 'province'
        WHEN kind IS NOT NULL THEN 'kind'
        ELSE 'total'
    END AS level"""
    return project(cube, level_expr, "*")


def get_top_products(
    orders: DataFrame, rules: AddressRules, places: int = 5
) -> DataFrame:
    """Return each province's top products by revenue, breaking ties by name."""
    product_totals = summarize(
        with_address_province(orders, rules),
        "province",
        "product",
        orders="count(*)",
        amount=total("fee"),
    )
    rank_expr = "row_number() OVER (PARTITION BY province ORDER BY amount DESC, product) AS place"
    ranked = project(
        product_totals, "province", "product", rank_expr, "orders", "amount"
    )
    return ranked.filter(f"place <= {places}")


def _aggregate_by_address(orders: DataFrame) -> DataFrame:
    return summarize(orders, "ip_num", orders="count(*)", amount=total("fee"))


def compute_province_reassignments(
    orders: DataFrame, old_rules: AddressRules, new_rules: AddressRules
) -> DataFrame:
    """Aggregate orders, IP addresses and revenue by their province under the old and new rules."""
    with_old_province = with_address_province(
        _aggregate_by_address(orders), old_rules, "old_province"
    )
    with_both_provinces = with_address_province(
        with_old_province, new_rules, "new_province"
    )
    return summarize(
        with_both_provinces, "old_province", "new_province", **_ADDRESS_AGGS
    )


def summarize_unmatched_ranges(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Aggregate unmatched orders for each gap between IP ranges, with the provinces of the adjacent ranges."""
    unmatched = join_address_gaps(_aggregate_by_address(orders), rules)
    gap_columns = ("gap_lo", "gap_hi", "province_below", "province_above")
    return summarize(unmatched, *gap_columns, **_ADDRESS_AGGS)


def summarize_rejected_rules(orders: DataFrame, rules: AddressRules) -> DataFrame:
    """Return each rejected rule line with the count and amount of unmatched orders it would cover.

    Rejected ranges can overlap arbitrarily, so each total is a difference of two prefix sums instead of a range join.
    """
    unmatched = with_address_province(_aggregate_by_address(orders), rules).filter(
        "province = ''"
    )
    bounds = rules.left_out.filter("lo <= hi").selectExpr(
        "line_no", "stack(2, lo, -1, hi + 1, 1) AS (ip_num, sign)"
    )
    ip_points = materialize(union_all([unmatched, bounds]))
    sort_keys = ["ip_num", "sign IS NULL", "line_no"]
    prefix_sums = with_prefix_sums(
        ip_points, sort_keys, orders_below="orders", amount_below="amount"
    ).filter("sign IS NOT NULL")
    rule_totals = summarize(
        prefix_sums,
        "line_no",
        orders="sum(sign * orders_below)",
        amount="sum(sign * amount_below)",
    )
    rejected_rules = rules.left_out.join(rule_totals, "line_no", "left")
    return project(
        rejected_rules,
        "line_no",
        "reason",
        "line_text",
        orders="coalesce(orders, 0)",
        amount=as_total("amount"),
    )


def build_province_scorecard(
    messages: DataFrame, province_lookup: Lookup, orders: DataFrame, rules: AddressRules
) -> DataFrame:
    """Combine recharge totals (by request day) and shop order totals (by arrival day) per province."""
    recharge_totals = summarize(
        filter_recharges(messages),
        "day",
        "province_code",
        recharges="count(*)",
        fail_orders="sum(failed)",
        recharge_fee=total("fee"),
    )
    shop_totals = summarize(
        with_address_province(orders, rules),
        f"{utc_date('arrived_at')} AS day",
        "province",
        shop_orders="count(*)",
        shop_amount=total("fee"),
    )
    return summarize(
        union_all([with_province_name(recharge_totals, province_lookup), shop_totals]),
        "day",
        "province",
        recharges="coalesce(sum(recharges), 0)",
        fail_orders="coalesce(sum(fail_orders), 0)",
        recharge_fee=total("recharge_fee"),
        shop_orders="coalesce(sum(shop_orders), 0)",
        shop_amount=total("shop_amount"),
    )
