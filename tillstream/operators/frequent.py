"""Track a feed's most frequent IP addresses (heavy hitters) in a fixed-size summary.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable summaries" (PODS 2012).
With k counters, each underestimates its address's true count by at most 1 / (k + 1) of all orders,
regardless of how the feed is batched.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize, union_all

SUMMARY_SCHEMA = (
    "total_orders bigint, counters array<struct<orders: bigint, ip_num: bigint>>"
)


def update_frequency_summary(
    summary: DataFrame, orders: DataFrame, num_counters: int
) -> DataFrame:
    """Merge ``orders`` into the single-row ``summary``, which is empty before the first batch."""
    # The total is tracked under a null address. No count can exceed it, so it always sorts first.
    weights_df = union_all(
        [
            project(orders, ip_num="explode(array(ip_num, NULL))", orders="1L"),
            project(summary, orders="total_orders"),
            summary.selectExpr("inline(counters)"),
        ]
    )
    counts_df = summarize(weights_df, "ip_num", orders="sum(orders)")
    top_counts_df = summarize(
        counts_df.orderBy(F.desc("orders"), "ip_num").limit(num_counters + 2),
        total_orders="coalesce(max(orders), 0)",
        ranked="sort_array(collect_list(if(ip_num IS NULL, NULL, struct(orders, ip_num))), false)",
    )
    decrement_expr = f"coalesce(get(ranked, {num_counters}).orders, 0)"
    decremented_counters = f"transform(ranked, c -> struct(c.orders - {decrement_expr} AS orders, c.ip_num AS ip_num))"
    return project(
        top_counts_df,
        "total_orders",
        counters=f"filter({decremented_counters}, c -> c.orders > 0)",
    )


def find_frequent_addresses(
    summary: DataFrame, min_share: float, num_counters: int
) -> DataFrame:
    """Return addresses that may account for at least ``min_share`` of orders, with lower-bound counts."""
    addresses_df = summary.selectExpr("total_orders", "inline(counters)")
    is_candidate = (
        f"orders + total_orders / {num_counters + 1} >= {min_share}D * total_orders"
    )
    return addresses_df.filter(is_candidate).select("ip_num", "orders", "total_orders")
