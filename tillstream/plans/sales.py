"""Queries on shop orders."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.ip_ranges import with_address_province
from tillstream.reports import estimates, households, sales
from tillstream.sources.data_folder import DataFolder


def ip_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid order with the province of its IP address."""
    data = DataFolder(spark, data_dir)
    geolocated = with_address_province(data.orders(), data.rules())
    return geolocated.select("seq", "ip_num", "kind", "fee", "province")


def sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's total revenue."""
    return sales.compute_revenue(DataFolder(spark, data_dir).orders())


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product category."""
    return sales.compute_revenue(DataFolder(spark, data_dir).orders(), "kind")


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per province, based on the buyer's IP address."""
    data = DataFolder(spark, data_dir)
    return sales.compute_revenue_by_province(data.orders(), data.rules())


def sales_province_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and buyers by province and category, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return sales.build_province_category_cube(data.orders(), data.rules())


def province_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each province."""
    data = DataFolder(spark, data_dir)
    return sales.get_top_products(data.orders(), data.rules())


def sales_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue reassigned between provinces by the updated IP range rules."""
    data = DataFolder(spark, data_dir)
    return sales.compute_province_reassignments(
        data.orders(), data.rules(), data.rules(update=True)
    )


def unlocated_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the IP ranges that have orders but no matching rule."""
    data = DataFolder(spark, data_dir)
    return sales.summarize_unmatched_ranges(data.orders(), data.rules())


def ip_rule_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed and overlapping IP range rules, with the revenue that fixing them would geolocate."""
    data = DataFolder(spark, data_dir)
    return sales.summarize_rejected_rules(data.orders(), data.rules())


def province_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine top-up metrics and shop revenue per day and province."""
    data = DataFolder(spark, data_dir)
    return sales.build_province_scorecard(
        data.messages(), data.dictionary(), data.orders(), data.rules()
    )


def buyer_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's group of linked accounts (household or ring), with its size and revenue."""
    return households.build_buyer_groups(DataFolder(spark, data_dir).orders())


def approx_rolling_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IP addresses per province over the trailing seven days."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_rolling_addresses(data.orders(), data.rules())


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per category."""
    return estimates.estimate_order_value_quantiles(
        DataFolder(spark, data_dir).orders()
    )
