"""Reconcile a snapshot of the key-value store with its source records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize, union_all
from tillstream.functions.amounts import parse_amount
from tillstream.operators.classify import parse_gateway_messages
from tillstream.operators.decode import decode_orders, decode_payments
from tillstream.operators.ip_ranges import AddressRules
from tillstream.operators.positions import filter_consumed
from tillstream.operators.recurrence import compute_monthly_recurrence
from tillstream.reports import store_entries
from tillstream.storage import materialize

TOLERANCE = "0.001"


def audit_store(
    snapshot: DataFrame,
    positions: DataFrame,
    feeds: Mapping[str, DataFrame],
    rules: AddressRules,
) -> DataFrame:
    """Return the store entries classified as 'stray', 'missing', 'unreadable', 'too_high' or 'too_low'.

    ``snapshot`` (store_key, field, value) is the store's state at the consumer's ``positions``. Rows for the same
    entry are summed. A phone's 'money' field is checked against the order-dependent monthly recurrence.
    """
    amounts = project(
        snapshot.filter(store_entries.IS_METRIC), "*", amount=parse_amount("value")
    )
    sum_if_all_valid = "IF(count(*) = count(amount), sum(amount), NULL)"
    stored = summarize(
        amounts, "store_key", "field", rows="count(*)", stored=sum_if_all_valid
    )
    finding_expr = f"""CASE
        WHEN expected IS NULL THEN 'stray'
        WHEN rows IS NULL THEN 'missing'
        WHEN stored IS NULL THEN 'unreadable'
        WHEN stored - expected > {TOLERANCE} THEN 'too_high'
        WHEN expected - stored > {TOLERANCE} THEN 'too_low'
    END"""
    entries = stored.join(
        _compute_expected_entries(filter_consumed(feeds, positions), rules),
        ["store_key", "field"],
        "full",
    )
    return project(
        entries,
        "store_key",
        "field",
        finding=finding_expr,
        stored="double(stored)",
        expected="double(expected)",
    ).filter("finding IS NOT NULL")


def _compute_expected_entries(
    feeds: Mapping[str, DataFrame], rules: AddressRules
) -> DataFrame:
    payments = materialize(
        decode_payments(feeds["payment"]).select(
            "seq", "phone", "month", "day", "money"
        )
    )
    entry_dfs = [
        store_entries.build_recharge_entries(parse_gateway_messages(feeds["recharge"])),
        store_entries.build_daily_payment_entries(payments),
        store_entries.build_recurrence_entries(
            compute_monthly_recurrence(store_entries.with_phone_store_key(payments))
        ),
        store_entries.build_revenue_entries(decode_orders(feeds["order"]), rules),
    ]
    return union_all(
        project(df, "store_key", "field", expected="CAST(value AS decimal(38,16))")
        for df in entry_dfs
    )
