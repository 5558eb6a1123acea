"""Jobs that populate the keyed store from stored files."""

from pyspark.sql import DataFrame

from tillstream.frames import union_all
from tillstream.operators.ip_ranges import AddressRules
from tillstream.operators.provinces import parse_dictionary
from tillstream.reports import store_entries
from tillstream.sinks.keyed_store import KeyedStore, as_text


def publish_dictionary(lines: DataFrame, store: KeyedStore) -> None:
    """Upsert province names from a dictionary file. Codes missing from the file are left unchanged."""
    store.upsert(store_entries.build_dictionary_entries(parse_dictionary(lines)))


def rebuild_metrics(
    messages: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    rules: AddressRules,
    store: KeyedStore,
) -> None:
    """Recompute all cumulative metrics from the full logs to recover a lost or corrupted store."""
    metric_entries = [
        store_entries.build_recharge_entries(messages),
        store_entries.build_payment_entries(store_entries.aggregate_payments(payments)),
        store_entries.build_revenue_entries(orders, rules),
    ]
    store.restore(
        union_all(map(as_text, metric_entries)), store_entries.METRIC_PREFIXES
    )
