"""Queries that decode the feeds and lookup files and run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import decode, ip_ranges
from tillstream.operators.decode import OnError
from tillstream.operators.provinces import parse_dictionary
from tillstream.reports import feed_quality
from tillstream.sinks.quarantine import open_quarantine_table
from tillstream.sources.data_folder import DataFolder
from tillstream.storage import allocate_scratch_path


def recharge_decode(
    spark: SparkSession, data_dir: str, on_error: OnError = "skip"
) -> DataFrame:
    """Decode valid gateway messages into a typed table."""
    records = DataFolder(spark, data_dir).records("recharge")
    return decode.decode_recharges(records, on_error).selectExpr(
        "seq", *decode.RECHARGE_COLUMNS
    )


def payment_decode(
    spark: SparkSession, data_dir: str, on_error: OnError = "skip"
) -> DataFrame:
    """Decode valid payments into a typed table with day and month keys."""
    records = DataFolder(spark, data_dir).records("payment")
    return decode.decode_payments(records, on_error).selectExpr(
        "seq", *decode.PAYMENT_COLUMNS
    )


def order_decode(
    spark: SparkSession, data_dir: str, on_error: OnError = "skip"
) -> DataFrame:
    """Decode valid shop orders into a typed table with numeric IP addresses."""
    records = DataFolder(spark, data_dir).records("order")
    return decode.decode_orders(records, on_error).selectExpr(
        "seq", *decode.ORDER_COLUMNS
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid records of all feeds, each with its reason."""
    quarantine = open_quarantine_table(
        spark, allocate_scratch_path(spark, "quarantine")
    )
    invalid = feed_quality.find_rejected_records(DataFolder(spark, data_dir).feeds())
    quarantine.append(invalid.hint("rebalance"), batch_id=0)
    return quarantine.read().select("feed", "seq", "reason", "payload")


def province_dict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the province dictionary into one name per code."""
    return parse_dictionary(DataFolder(spark, data_dir).province_lines())


def ip_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid IP range rules, logging the counts of malformed and overlapping lines."""
    return DataFolder(spark, data_dir).rules().ranges


def ip_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the full IP address space, merging adjacent ranges and including gaps."""
    return ip_ranges.build_address_map(DataFolder(spark, data_dir).rules().ranges)


def feed_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record, reject and duplicate counts, with amounts, per feed and arrival day."""
    return feed_quality.compute_control_totals(DataFolder(spark, data_dir).feeds())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the two JSON feeds, and when they were first and last seen."""
    return feed_quality.profile_schema_drift(
        DataFolder(spark, data_dir).feeds("recharge", "payment")
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record count and amount that each lateness threshold would drop."""
    data = DataFolder(spark, data_dir)
    return feed_quality.profile_lateness(data.messages(), data.payments())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog size and age from the stored offsets, per topic and partition."""
    data = DataFolder(spark, data_dir)
    return feed_quality.consumer_lag(data.feeds(), data.start_positions())
