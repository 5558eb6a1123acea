"""Queries that replay a stored log through a streaming job and return the job's persisted output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.decode import FEEDS
from tillstream.operators.positions import unconsumed_predicate, get_topic_positions
from tillstream.sources.data_folder import DataFolder
from tillstream.storage import allocate_scratch_path
from tillstream.streaming import provinces, time_buckets
from tillstream.streaming.addresses import AddressSessions, AddressHeavyHitters
from tillstream.streaming.drill import crash_and_recover
from tillstream.streaming.ingest import RawIngestion, ConsumerMigration
from tillstream.streaming.job import RunOptions, StreamJob
from tillstream.streaming.order_revenue import OrderRevenue
from tillstream.streaming.pacing import RateLimitedConsumer
from tillstream.streaming.payment_totals import (
    MonthlyRecurrence,
    PaymentTotals,
    PublishedMonthlyRecurrence,
)
from tillstream.streaming.recharge_monitor import RechargeMonitor
from tillstream.streaming.store_takeover import StoreMigration
from tillstream.streaming.unanswered import UnansweredSubmits

PLANNED_STOP = datetime(2024, 3, 18, tzinfo=UTC)


def _new_output_path(spark: SparkSession) -> str:
    return allocate_scratch_path(spark, "output")


def _new_run_options(spark: SparkSession, interval: str | None = None) -> RunOptions:
    return RunOptions(allocate_scratch_path(spark, "progress"), interval)


def _run_job(job: StreamJob, records: DataFrame) -> DataFrame:
    return job.run_through([records], _new_run_options(job.spark))


def recharge_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-up monitor and return its five outputs, one row per metric."""
    data = DataFolder(spark, data_dir)
    job = RechargeMonitor(spark, _new_output_path(spark), data.dictionary())
    return _run_job(job, data.log("recharge").stream())


def payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed store of daily payment totals and monthly averages per phone."""
    log = DataFolder(spark, data_dir).log("payment")
    return _run_job(PaymentTotals(spark, _new_output_path(spark)), log.stream())


def order_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed store of shop revenue in total, per category and per province."""
    data = DataFolder(spark, data_dir)
    return _run_job(
        OrderRevenue(spark, _new_output_path(spark), data.rules()),
        data.log("order").stream(),
    )


def recharge_restart_job(
    spark: SparkSession, data_dir: str, stop_at: datetime = PLANNED_STOP
) -> DataFrame:
    """Return hourly top-up totals after a planned stop and a crash between a write and its checkpoint commit."""
    job = time_buckets.HourlyTotals(spark, _new_output_path(spark))
    options = _new_run_options(spark)
    for run_index, records in enumerate(
        DataFolder(spark, data_dir).log("recharge").replay_around(stop_at)
    ):
        if run_index == 0:
            job.run(records, options)
        else:
            crash_and_recover(job, records, options)
    return job.result()


def stream_rule_switch(
    spark: SparkSession, data_dir: str, switch_at: datetime = PLANNED_STOP
) -> DataFrame:
    """Return revenue per province after restarting the shop job with the updated IP range rules."""
    data = DataFolder(spark, data_dir)
    output_path = _new_output_path(spark)
    options = _new_run_options(spark)
    for run_index, records in enumerate(data.log("order").replay_around(switch_at)):
        job = OrderRevenue(spark, output_path, data.rules(update=run_index > 0))
        job.run(records, options)
    return job.provinces()


def resume_from_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume all feeds from a previous consumer's offsets and return the new offsets."""
    data = DataFolder(spark, data_dir)
    job = ConsumerMigration(spark, _new_output_path(spark), data.start_positions())
    return _run_job(
        job, job.new_records({feed: data.log(feed).stream() for feed in FEEDS})
    )


def store_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a previous consumer's store and update its counters with the unconsumed records."""
    data = DataFolder(spark, data_dir)
    job = StoreMigration(spark, _new_output_path(spark), data.rules())
    job.open(data.store_snapshot(), data.start_positions())
    return _run_job(
        job, job.new_records({feed: data.log(feed).stream() for feed in FEEDS})
    )


def monthly_figure_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-dependent metric per phone key, resuming from a previous consumer's store."""
    data = DataFolder(spark, data_dir)
    job = PublishedMonthlyRecurrence(spark, _new_output_path(spark))
    job.open(data.store_snapshot())
    is_unconsumed = unconsumed_predicate(
        get_topic_positions(data.start_positions(), "payment")
    )
    return _run_job(job, data.log("payment").stream_in_order(is_unconsumed))


def stream_partition_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume payments at a low rate limit for three batches, restart at a higher one, and return the ledger."""
    backlog = DataFolder(spark, data_dir).records("payment")
    output_path = _new_output_path(spark)
    RateLimitedConsumer(spark, output_path).run(
        backlog, rate=100, interval=1, max_batches=3, wait=False
    )
    restarted_consumer = RateLimitedConsumer(spark, output_path)
    restarted_consumer.run(backlog, rate=600, interval=2, wait=False)
    return restarted_consumer.result()


def stream_paced_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest the gateway's backlog in several micro-batches and return the manifest."""
    records = DataFolder(spark, data_dir).log("recharge", batch_bytes).stream_paced()
    return RawIngestion(spark, _new_output_path(spark)).run_through(
        [records], _new_run_options(spark, interval)
    )


def stream_tumbling_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate top-ups per minute, hour, day and month, with late records in their own buckets."""
    log = DataFolder(spark, data_dir).log("recharge")
    return _run_job(
        time_buckets.CalendarBuckets(spark, _new_output_path(spark)), log.stream()
    )


def stream_dedup_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly top-up volume after deduplicating resent messages."""
    log = DataFolder(spark, data_dir).log("recharge")
    return _run_job(
        time_buckets.DeduplicatedHourlyFlow(spark, _new_output_path(spark)),
        log.stream(),
    )


def stream_hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly top-up totals, finalized after a two-hour grace period, and report late arrivals."""
    log = DataFolder(spark, data_dir).log("recharge")
    return _run_job(
        time_buckets.FinalizedHourlyTotals(spark, _new_output_path(spark)), log.stream()
    )


def stream_batch_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute province statistics per arrival day."""
    data = DataFolder(spark, data_dir)
    job = provinces.ArrivalDayStats(spark, _new_output_path(spark), data.dictionary())
    return _run_job(job, data.log("recharge").stream())


def stream_failures_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert failed top-up counts, keeping one row per province name and hour."""
    data = DataFolder(spark, data_dir)
    job = provinces.HourlyFailures(spark, _new_output_path(spark), data.dictionary())
    return _run_job(job, data.log("recharge").stream())


def stream_province_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative totals per province, with ranks for the top ten."""
    data = DataFolder(spark, data_dir)
    job = provinces.Leaderboard(spark, _new_output_path(spark), data.dictionary())
    return _run_job(job, data.log("recharge").stream())


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-hour sliding windows in which at least half of a province's top-ups failed."""
    data = DataFolder(spark, data_dir)
    job = provinces.FailureAlerts(spark, _new_output_path(spark), data.dictionary())
    return _run_job(job, data.log("recharge").stream())


def stream_unanswered_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted top-ups that received no notification within an hour."""
    log = DataFolder(spark, data_dir).log("recharge")
    return _run_job(UnansweredSubmits(spark, _new_output_path(spark)), log.stream())


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order-dependent metric per phone and month, keeping state across micro-batches."""
    log = DataFolder(spark, data_dir).log("payment")
    return _run_job(
        MonthlyRecurrence(spark, _new_output_path(spark)), log.stream_in_order()
    )


def stream_address_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize orders by IP address and compute each session's revenue."""
    log = DataFolder(spark, data_dir).log("order")
    return _run_job(AddressSessions(spark, _new_output_path(spark)), log.stream())


def stream_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with at least 0.5% of all orders, using fixed-size state."""
    log = DataFolder(spark, data_dir).log("order")
    return _run_job(AddressHeavyHitters(spark, _new_output_path(spark)), log.stream())
