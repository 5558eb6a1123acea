"""Queries on the top-up gateway's messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.flow_forecast import forecast_week
from tillstream.models.recharge_failure import score_failures
from tillstream.operators.decode import decode_recharges
from tillstream.operators.provinces import with_province_name
from tillstream.reports import recharge, recharge_health, recharge_trends
from tillstream.sources.data_folder import DataFolder

TRAINING_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def recharge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid message with its time buckets, outcome flags, counted fee and province."""
    data = DataFolder(spark, data_dir)
    return with_province_name(data.messages(), data.dictionary()).selectExpr(
        "seq",
        "minute",
        "hour",
        "is_order",
        "success",
        "failed",
        "fee",
        "province_code",
        "province",
    )


def recharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide top-up amount, successful order count and total order count."""
    return recharge.totals(DataFolder(spark, data_dir).messages())


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute across all services."""
    return recharge.count_messages_per_minute(DataFolder(spark, data_dir).messages())


def hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and amount of successful top-ups per hour."""
    return recharge.hourly_flow(DataFolder(spark, data_dir).messages())


def province_hourly_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed top-ups per province code and hour."""
    data = DataFolder(spark, data_dir)
    return recharge.count_hourly_failures(data.messages(), data.dictionary())


def province_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-up order count, failure count and failure rate per province."""
    data = DataFolder(spark, data_dir)
    return recharge.order_stats(data.messages(), data.dictionary())


def province_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by top-up order count, with their success rates."""
    data = DataFolder(spark, data_dir)
    return recharge.get_top_provinces(
        recharge.aggregate_outcomes_by_province(data.messages(), data.dictionary())
    )


def daily_province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten provinces by volume, with their previous-day rank."""
    data = DataFolder(spark, data_dir)
    return recharge.rank_provinces_daily(data.messages(), data.dictionary())


def recharge_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate top-ups by day and province, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return recharge.build_recharge_rollup(data.messages(), data.dictionary())


def province_rename_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-ups reassigned to a different province name by the updated dictionary."""
    data = DataFolder(spark, data_dir)
    updated_dictionary = data.dictionary(update=True)
    return recharge.compute_rename_restatement(
        data.messages(), data.dictionary(), updated_dictionary
    )


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find province codes in the feed that are missing from the dictionary."""
    data = DataFolder(spark, data_dir)
    return recharge.find_unknown_codes(data.messages(), data.dictionary())


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures by province and result code."""
    data = DataFolder(spark, data_dir)
    return recharge_health.summarize_failure_codes(data.messages(), data.dictionary())


def province_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive hours in which at least half of a province's top-ups failed."""
    data = DataFolder(spark, data_dir)
    return recharge_health.detect_outages(data.messages(), data.dictionary())


def failure_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a province's failure rate far exceeds its baseline from the previous week."""
    return recharge_health.detect_failure_anomalies(
        DataFolder(spark, data_dir).messages()
    )


def notify_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request-to-notification latency percentiles per province and outcome."""
    data = DataFolder(spark, data_dir)
    return recharge_health.compute_notify_latency(data.messages(), data.dictionary())


def request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submits with notifications, reporting daily requests and amounts by match status."""
    decoded = decode_recharges(DataFolder(spark, data_dir).records("recharge"))
    return recharge_health.reconcile_requests(decoded)


def minute_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for every minute, with a moving average and a running daily count."""
    return recharge_trends.minute_trend(DataFolder(spark, data_dir).messages())


def hourly_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's top-ups with the same hour a day and a week earlier."""
    return recharge_trends.compare_week_over_week(
        DataFolder(spark, data_dir).messages()
    )


def recharge_failure_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each top-up after the training period."""
    return score_failures(DataFolder(spark, data_dir).messages(), train_before)


def hourly_flow_forecast(
    spark: SparkSession, data_dir: str, start: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast one week of successful top-ups per province and hour."""
    data = DataFolder(spark, data_dir)
    return forecast_week(data.messages(), data.dictionary(), start)
