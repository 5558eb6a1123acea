"""Streaming jobs that track order activity by IP address."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import cached, project, summarize, union_all
from tillstream.functions.amounts import TOTAL_TYPE
from tillstream.functions.times import MINUTE, add_seconds
from tillstream.operators.decode import decode_orders
from tillstream.operators.frequent import (
    SUMMARY_SCHEMA,
    update_frequency_summary,
    find_frequent_addresses,
)
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.sessions import build_partial_sessions, merge_sessions
from tillstream.sinks.tables import BatchTable, KeyedTable
from tillstream.streaming.job import ForeachBatchJob, get_time_bounds


class AddressSessions(ForeachBatchJob):
    """Maintain a table of shopping sessions per IP address, including open sessions.

    Each batch extends or merges the stored sessions within the session gap of its orders and
    deletes the superseded ones, so batches can arrive in any order.
    """

    def __init__(
        self, spark: SparkSession, output: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, output)
        self.gap = gap_seconds
        self.sessions = KeyedTable(
            spark,
            f"{output}/sessions",
            "ip_num bigint, started_at timestamp, ended_at timestamp",
            f"orders bigint, amount {TOTAL_TYPE}",
            cluster_by="ended_at",
        )

    def process(self, records: DataFrame, batch_id: int) -> None:
        with cached(
            build_partial_sessions(decode_orders(records), self.gap)
        ) as partial_sessions:
            bounds = get_time_bounds(partial_sessions, "started_at", "ended_at")
            if bounds is None:
                return
            stored = project(
                self._nearby(partial_sessions, *bounds),
                "*",
                stored_as="struct(started_at, ended_at)",
            )
            sessions = merge_sessions(
                union_all([partial_sessions, stored]),
                self.gap,
                has_new_orders="bool_or(stored_as IS NULL)",
                absorbed="collect_list(stored_as)",
            )
            self.sessions.upsert(
                _to_changelog(sessions.filter("has_new_orders")), batch_id
            )

    def _nearby(self, partial_sessions: DataFrame, start: str, end: str) -> DataFrame:
        """Load only the stored sessions within the session gap of their address's time range in the batch."""
        ip_bounds = summarize(
            partial_sessions,
            "ip_num AS batch_ip",
            earliest=add_seconds("min(started_at)", -self.gap),
            latest=add_seconds("max(ended_at)", self.gap),
        )
        ip_lookup = Lookup(ip_bounds, estimate_size_bytes(partial_sessions))
        time_filter = f"ended_at >= {add_seconds(start, -self.gap)} AND started_at <= {add_seconds(end, self.gap)}"
        join_condition = (
            "ip_num = batch_ip AND ended_at >= earliest AND started_at <= latest"
        )
        return self.sessions.narrowed(
            lambda stored: ip_lookup.restrict(
                stored.filter(time_filter), join_condition
            )
        )

    def result(self) -> DataFrame:
        return self.sessions.current()


def _to_changelog(sessions: DataFrame) -> DataFrame:
    """Return an upsert for each merged session and a tombstone for each session key it supersedes."""
    current_bounds = "struct(started_at, ended_at)"
    versions = project(
        sessions, "*", bounds=f"explode(array_union(array({current_bounds}), absorbed))"
    )
    return project(
        versions,
        "ip_num",
        "bounds.*",
        "orders",
        "amount",
        removed=f"bounds != {current_bounds}",
    )


class AddressHeavyHitters(ForeachBatchJob):
    """Find the most frequent IP addresses in the order stream using fixed-size state.

    Every address with at least ``share`` of all orders is reported. Counts, and therefore reported
    shares, are approximate, with an error below 1 / ``counters`` of all orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        share: float = 0.005,
        counters: int = 2000,
    ):
        if share * counters < 1:
            raise ValueError(
                f"{counters} counters are too few to find a share of {share}"
            )
        super().__init__(spark, output)
        self.share = share
        self.counters = counters
        self.summary = BatchTable(spark, f"{output}/summary", SUMMARY_SCHEMA)

    def process(self, records: DataFrame, batch_id: int) -> None:
        updated_summary = update_frequency_summary(
            self.summary.read(), decode_orders(records), self.counters
        )
        self.summary.replace(updated_summary, batch_id)

    def result(self) -> DataFrame:
        return find_frequent_addresses(self.summary.read(), self.share, self.counters)
