"""Group buyers who order from the same IP addresses, such as households or account rings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.functions.amounts import total
from tillstream.operators.components import connected_components
from tillstream.operators.skew import salted_join
from tillstream.storage import materialize

MAX_HOUSEHOLD_BUYERS = 20


def build_buyer_groups(
    orders: DataFrame, max_buyers: int = MAX_HOUSEHOLD_BUYERS
) -> DataFrame:
    """Return each buyer's group ID (the group's lowest buyer ID), group size and group revenue.

    Groups are the connected components of buyers linked by shared IP addresses. An address
    with more than ``max_buyers`` buyers is treated as a public gateway and creates no edges.
    """
    ip_buyers = materialize(summarize(orders, "ip_num", "buyer", amount=total("fee")))
    components = connected_components(_build_buyer_edges(ip_buyers, max_buyers))
    buyers = summarize(ip_buyers, "buyer", amount=total("amount"))
    labelled = buyers.join(components, F.expr("buyer = node"), "left")
    members = materialize(
        project(labelled, "buyer", "amount", label="coalesce(component, buyer)")
    )
    groups = summarize(
        members,
        "label",
        group_id="min(buyer)",
        group_buyers="count(*)",
        group_amount=total("amount"),
    )
    return salted_join(members, groups, ["label"]).drop("label", "amount")


def _build_buyer_edges(ip_buyers: DataFrame, max_buyers: int) -> DataFrame:
    """Build edges from the lowest buyer ID of each shared IP address to all of its buyers.

    ``max_buyers + 1`` rows are enough to identify a public gateway, so its remaining buyers
    do not need to be shuffled.
    """
    ranked = project(
        ip_buyers, "*", n="row_number() OVER (PARTITION BY ip_num ORDER BY buyer)"
    )
    addresses = summarize(
        ranked.filter(f"n <= {max_buyers + 1}"), "ip_num", buyers="collect_list(buyer)"
    )
    shared_addresses = addresses.filter(f"size(buyers) BETWEEN 2 AND {max_buyers}")
    return project(shared_addresses, a="array_min(buyers)", b="explode(buyers)")
