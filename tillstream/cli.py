"""Command-line interface with a subcommand for each job and one for running predefined queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.archive import RechargeArchive
from tillstream.jobs.backfill import backfill
from tillstream.jobs.housekeeping import HourlyDeltas, MessageCounters
from tillstream.jobs.merges import DailyPayments, RequestStatus
from tillstream.jobs.report_export import export_log
from tillstream.jobs.store import publish_dictionary, rebuild_metrics
from tillstream.operators.decode import FEEDS
from tillstream.operators.ip_ranges import load_rules
from tillstream.operators.positions import get_topic_positions
from tillstream.operators.provinces import load_dictionary
from tillstream.plans.catalog import QUERIES
from tillstream.reports.store_audit import audit_store
from tillstream.session import build_session
from tillstream.sinks.database import get_configured_database
from tillstream.sinks.keyed_store import open_store
from tillstream.sinks.tables import list_obsolete_folders
from tillstream.sources.data_folder import DataFolder
from tillstream.sources.lines import read_lines
from tillstream.sources.logs import StoredLog
from tillstream.sources.topics import open_topic
from tillstream.streaming import addresses, provinces, time_buckets
from tillstream.streaming.ingest import RawIngestion, ConsumerMigration
from tillstream.streaming.job import RunOptions, StreamJob
from tillstream.streaming.order_revenue import OrderRevenue
from tillstream.streaming.pacing import RateLimitedConsumer
from tillstream.streaming.payment_totals import (
    PaymentTotals,
    PublishedMonthlyRecurrence,
)
from tillstream.streaming.recharge_monitor import RechargeMonitor
from tillstream.streaming.store_takeover import StoreMigration
from tillstream.streaming.unanswered import UnansweredSubmits


def _parse_feed_and_topic(text: str) -> tuple[str, str]:
    feed, _, location = text.partition("=")
    if feed not in FEEDS or not location:
        raise ArgumentTypeError(
            f"expected FEED=TOPIC with a feed out of {', '.join(FEEDS)}"
        )
    return feed, location


_TOPIC_HELP = "kafka://host:port/name, or a folder of Parquet records"
_OPTIONS = {
    "source": {"required": True, "help": f"the topic to read: {_TOPIC_HELP}"},
    "topic": {"required": True, "help": f"the topic to fill: {_TOPIC_HELP}"},
    "feed": {
        "required": True,
        "action": "append",
        "type": _parse_feed_and_topic,
        "metavar": "FEED=TOPIC",
    },
    "positions": {
        "required": True,
        "help": "a Parquet table of topic, partition_no and next_seq",
    },
    "snapshot": {
        "required": True,
        "help": "a Parquet dump of a keyed store: store_key, field, value",
    },
    "from-positions": {
        "help": "start at these positions: a Parquet table of topic, partition_no and next_seq"
    },
    "from-snapshot": {
        "help": "start with the totals in this Parquet dump of the store"
    },
    "rate": {
        "required": True,
        "type": float,
        "help": "records per second and partition",
    },
    "seconds": {
        "type": float,
        "default": 1.0,
        "help": "the time from one batch to the next",
    },
    "caught-up-to": {
        "required": True,
        "type": datetime.fromisoformat,
        "metavar": "TIME",
    },
    "state-partitions": {
        "type": int,
        "help": "the partitions of the job's state, fixed by its first run",
    },
    "data": {"required": True, "help": "the folder of stored logs and lookup tables"},
    "log": {"required": True, "help": "a Parquet file or folder of raw records"},
    "text-files": {"required": True, "help": "a file, folder or pattern of text logs"},
    "dictionary": {"required": True, "help": "the province dictionary file"},
    "rules": {"required": True, "help": "the address rule file"},
    "output": {"required": True, "help": "the folder of the job's tables"},
    "progress": {"required": True, "help": "the folder of the job's checkpoints"},
    "table": {"required": True, "help": "the folder of one table"},
    "store": {"help": "a redis:// URL or a folder (default: OUTPUT/store)"},
    "into": {"required": True, "help": "the keyed store: a redis:// URL or a folder"},
    "export": {
        "action": "store_true",
        "help": "load the reports into spark.tillstream.jdbc.url",
    },
    "batch-limit": {
        "type": int,
        "help": "the most records (Kafka) or files (folder) per batch",
    },
    "interval": {"help": "the least time between batches, such as '2 seconds'"},
    "follow": {"action": "store_true", "help": "keep running after catching up"},
    "load-id": {
        "required": True,
        "type": int,
        "help": "a number above that of all earlier loads",
    },
    "through": {"required": True, "type": date.fromisoformat, "metavar": "DATE"},
    "hours-from": {"required": True, "type": datetime.fromisoformat, "metavar": "DATE"},
    "minutes-from": {
        "required": True,
        "type": datetime.fromisoformat,
        "metavar": "DATE",
    },
    "save": {
        "help": "a new folder for the result as Parquet (default: show the first rows)"
    },
}
_RUN_OPTIONS = (
    "output",
    "progress",
    "batch-limit",
    "interval",
    "follow",
    "state-partitions",
)
_INITIAL_STATE_OPTIONS = ("from-positions", "from-snapshot")
_TOPIC_BY_JOB = {
    RechargeMonitor: "recharge",
    PaymentTotals: "payment",
    PublishedMonthlyRecurrence: "payment",
    OrderRevenue: "order",
}

_STREAM_JOBS = {
    "recharge-monitor": (
        RechargeMonitor,
        "dictionary",
        "store",
        "export",
        *_INITIAL_STATE_OPTIONS,
    ),
    "payment-totals": (PaymentTotals, "store", *_INITIAL_STATE_OPTIONS),
    "order-revenue": (OrderRevenue, "rules", "store", *_INITIAL_STATE_OPTIONS),
    "raw-landing": (RawIngestion,),
    "hourly-totals": (time_buckets.HourlyTotals,),
    "calendar-buckets": (time_buckets.CalendarBuckets,),
    "distinct-hourly-flow": (time_buckets.DeduplicatedHourlyFlow,),
    "hourly-close": (time_buckets.FinalizedHourlyTotals,),
    "hourly-failures": (provinces.HourlyFailures, "dictionary"),
    "leaderboard": (provinces.Leaderboard, "dictionary"),
    "failure-alerts": (provinces.FailureAlerts, "dictionary"),
    "arrival-day-stats": (provinces.ArrivalDayStats, "dictionary"),
    "unanswered-submits": (UnansweredSubmits,),
    "monthly-figure": (PublishedMonthlyRecurrence, "store", *_INITIAL_STATE_OPTIONS),
    "address-sessions": (addresses.AddressSessions,),
    "heavy-addresses": (addresses.AddressHeavyHitters,),
}
_LOADED_TABLES = {
    "load-archive": RechargeArchive,
    "load-request-status": RequestStatus,
    "load-daily-payments": DailyPayments,
    "load-message-counters": MessageCounters,
}


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        args.progress,
        args.interval,
        args.follow,
        state_partitions=args.state_partitions,
    )


def _read_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return StoredLog(spark, args.log).records()


def _stream(job_type: type[StreamJob], spark: SparkSession, args: Namespace) -> None:
    job_kwargs = {}
    if "dictionary" in args:
        job_kwargs["dictionary"] = load_dictionary(read_lines(spark, args.dictionary))
    if "rules" in args:
        job_kwargs["rules"] = load_rules(read_lines(spark, args.rules))
    if "store" in args and args.store:
        job_kwargs["store"] = open_store(spark, args.store)
    if "export" in args and args.export:
        job_kwargs["database"] = get_configured_database(spark)
    job = job_type(spark, args.output, **job_kwargs)
    start_positions = None
    if "from_snapshot" in args and args.from_snapshot:
        job.open(spark.read.parquet(args.from_snapshot))
    if "from_positions" in args and args.from_positions:
        start_positions = get_topic_positions(
            spark.read.parquet(args.from_positions), _TOPIC_BY_JOB[job_type]
        )
    job.run(
        open_topic(args.source, args.batch_limit).stream(spark, start_positions),
        _build_run_options(args),
    )


def _read_topic_streams(
    spark: SparkSession, args: Namespace, positions: DataFrame
) -> dict[str, DataFrame]:
    topics = {
        feed: open_topic(location, args.batch_limit) for feed, location in args.feed
    }
    return {
        feed: topic.stream(spark, get_topic_positions(positions, feed))
        for feed, topic in topics.items()
    }


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _load_table(table_type: type, spark: SparkSession, args: Namespace) -> None:
    table_type(spark, args.output).load(_read_log(spark, args), args.load_id)


def _resume_feeds(spark: SparkSession, args: Namespace) -> None:
    """Resume consuming feeds from another consumer's saved positions."""
    positions = spark.read.parquet(args.positions)
    job = ConsumerMigration(spark, args.output, positions)
    job.run(
        job.new_records(_read_topic_streams(spark, args, positions)),
        _build_run_options(args),
    )


def _resume_store(spark: SparkSession, args: Namespace) -> None:
    """Resume updating another consumer's store counters from its positions in all three feeds."""
    positions = spark.read.parquet(args.positions)
    store = args.store and open_store(spark, args.store)
    job = StoreMigration(
        spark, args.output, load_rules(read_lines(spark, args.rules)), store
    )
    job.open(spark.read.parquet(args.snapshot), positions)
    job.run(
        job.new_records(_read_topic_streams(spark, args, positions)),
        _build_run_options(args),
    )


def _audit_store(spark: SparkSession, args: Namespace) -> None:
    """Compare a store snapshot with the stored logs and list mismatched entries."""
    snapshot = spark.read.parquet(args.snapshot)
    positions = spark.read.parquet(args.positions)
    rules = load_rules(read_lines(spark, args.rules))
    _save_or_show(
        audit_store(snapshot, positions, DataFolder(spark, args.data).feeds(), rules),
        args,
    )


def _drain_payments(spark: SparkSession, args: Namespace) -> None:
    """Consume a stored payment log with a per-partition rate limit, recording each batch in a ledger."""
    RateLimitedConsumer(spark, args.output).run(
        _read_log(spark, args), args.rate, args.seconds
    )


def _publish_final_hours(spark: SparkSession, args: Namespace) -> None:
    """Publish the hourly-close totals that are final once all arrivals before the cutoff are processed."""
    _save_or_show(
        time_buckets.FinalizedHourlyTotals(spark, args.output).final_hours(
            args.caught_up_to
        ),
        args,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Send every line of stored text logs to a topic."""
    backfill(spark, args.text_files, open_topic(args.topic))


def _publish_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Upsert a province dictionary into the keyed store."""
    publish_dictionary(read_lines(spark, args.dictionary), open_store(spark, args.into))


def _rebuild_store(spark: SparkSession, args: Namespace) -> None:
    """Recompute all cumulative metrics in the keyed store from the stored logs."""
    data = DataFolder(spark, args.data)
    store = open_store(spark, args.into)
    rebuild_metrics(
        data.messages(), data.payments(), data.orders(), data.rules(), store
    )


def _export_reports(spark: SparkSession, args: Namespace) -> None:
    """Load the top-up reports of a stored log into the database at spark.tillstream.jdbc.url."""
    dictionary = load_dictionary(read_lines(spark, args.dictionary))
    export_log(
        _read_log(spark, args),
        dictionary,
        get_configured_database(spark),
        str(args.load_id),
    )


def _load_hourly_deltas(spark: SparkSession, args: Namespace) -> None:
    """Append hourly order and fee deltas for newly arrived records in a stored log."""
    HourlyDeltas(spark, args.output).load(_read_log(spark, args))


def _compact_hourly_deltas(spark: SparkSession, args: Namespace) -> None:
    """Compact hourly deltas through the given arrival date into one row per hour."""
    HourlyDeltas(spark, args.output).compact(args.through)


def _roll_up_message_counters(spark: SparkSession, args: Namespace) -> None:
    """Roll up old per-minute counters into hourly or daily buckets based on their age."""
    MessageCounters(spark, args.output).apply_retention(
        args.hours_from, args.minutes_from
    )


def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the table folders superseded by later writes."""
    for folder in list_obsolete_folders(spark, args.table):
        print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data folder."""
    _save_or_show(QUERIES[args.name](spark, args.data), args)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def build_parser() -> ArgumentParser:
    """Build the CLI parser, which sets ``run`` to a handler taking the session and parsed arguments."""
    parser = ArgumentParser(
        prog="tillstream", description="Jobs on top-up, payment and shop feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, doc_source: object = None
    ) -> ArgumentParser:
        summary = _get_doc_summary(doc_source or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler)
        return subparser

    for name, (job_type, *job_options) in _STREAM_JOBS.items():
        add_command(
            name,
            partial(_stream, job_type),
            "source",
            *job_options,
            *_RUN_OPTIONS,
            doc_source=job_type,
        )
    add_command("take-over", _resume_feeds, "feed", "positions", *_RUN_OPTIONS)
    add_command(
        "take-over-store",
        _resume_store,
        "feed",
        "positions",
        "snapshot",
        "rules",
        "store",
        *_RUN_OPTIONS,
    )
    add_command(
        "audit-store", _audit_store, "snapshot", "positions", "data", "rules", "save"
    )
    add_command("drain-payments", _drain_payments, "log", "output", "rate", "seconds")
    add_command("final-hours", _publish_final_hours, "output", "caught-up-to", "save")
    add_command("backfill", _backfill, "text-files", "topic")
    add_command("publish-dictionary", _publish_dictionary, "dictionary", "into")
    add_command("rebuild-store", _rebuild_store, "data", "into")
    add_command("export-reports", _export_reports, "log", "dictionary", "load-id")
    for name, table_type in _LOADED_TABLES.items():
        add_command(
            name,
            partial(_load_table, table_type),
            "log",
            "output",
            "load-id",
            doc_source=table_type.apply,
        )
    add_command("load-hourly-deltas", _load_hourly_deltas, "log", "output")
    add_command("compact-hourly-deltas", _compact_hourly_deltas, "output", "through")
    add_command(
        "fold-message-counters",
        _roll_up_message_counters,
        "output",
        "hours-from",
        "minutes-from",
    )
    add_command("list-obsolete", _list_obsolete, "table")
    add_command("query", _query, "data", "save").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    subparsers.add_parser(
        "list-queries", help="Describe the ready-made queries."
    ).set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session unless ``spark`` is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if args.run:
        args.run(spark or build_session("tillstream"), args)
    else:
        for name, query in QUERIES.items():
            print(f"{name}: {_get_doc_summary(query)}")
