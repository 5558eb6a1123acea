"""Queries on payments and per-phone payment behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.phone_lapse import score_lapses
from tillstream.models.spend_segments import cluster_phones_by_spend
from tillstream.models.suspicious_phones import compute_suspicion_scores
from tillstream.operators.recurrence import compute_monthly_recurrence
from tillstream.reports import estimates, payments, subscribers
from tillstream.sinks.tables import BatchTable
from tillstream.reports.refunds import match_refunds
from tillstream.sources.data_folder import DataFolder
from tillstream.storage import materialize, allocate_scratch_path


def daily_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total payment amount per day."""
    return payments.compute_daily_totals(DataFolder(spark, data_dir).payments())


def phone_monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average payment and payment count per phone and month."""
    return payments.compute_monthly_average(DataFolder(spark, data_dir).payments())


def phone_monthly_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-dependent metric per phone and month that legacy consumers rely on."""
    decoded = DataFolder(spark, data_dir).payments()
    return compute_monthly_recurrence(
        materialize(decoded.select("month", "phone", "seq", "money"))
    )


def payment_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals with month-to-date and trailing seven-day sums."""
    return payments.compute_month_to_date(DataFolder(spark, data_dir).payments())


def monthly_top_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 100 phones by amount paid, with their share of the monthly total."""
    return payments.get_top_phones(DataFolder(spark, data_dir).payments())


def phone_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each phone's recency, frequency, spend and payment cadence."""
    return subscribers.build_payment_profile(DataFolder(spark, data_dir).payments())


def phone_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly phone retention by first-payment cohort."""
    return subscribers.compute_cohort_retention(DataFolder(spark, data_dir).payments())


def payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a phone makes four or more payments within ten minutes."""
    return subscribers.detect_payment_bursts(DataFolder(spark, data_dir).payments())


def approx_active_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate daily and monthly active phones."""
    sketch_table = BatchTable(
        spark, allocate_scratch_path(spark, "sketches"), estimates.DAILY_PHONE_SCHEMA
    )
    daily_sketches = estimates.build_daily_phone_sketches(
        DataFolder(spark, data_dir).payments()
    )
    sketch_table.append(daily_sketches, batch_id=0)
    return estimates.estimate_active_phones(sketch_table.read())


def phone_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phones into four segments by payment frequency and spend."""
    return cluster_phones_by_spend(DataFolder(spark, data_dir).payments())


def phone_lapse_model(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 3
) -> DataFrame:
    """Predict each known phone's probability of making no payment in the given month."""
    return score_lapses(DataFolder(spark, data_dir).payments(), year, month)


def suspicious_phone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all phones by how anomalous their amounts, timing and refunds are."""
    return compute_suspicion_scores(DataFolder(spark, data_dir).payments())


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every refund with the payment it reverses, if any."""
    return match_refunds(DataFolder(spark, data_dir).payments())
