"""Sessionization of shop orders by IP address, based on an inactivity gap."""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.functions.amounts import total
from tillstream.functions.times import bucket_number, add_seconds


def build_partial_sessions(orders: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate each IP address's orders into time buckets of ``gap_seconds``.

    Orders in the same bucket always share a session. Even a high-volume address produces only one
    row per bucket, which keeps the sort in ``merge_sessions`` small.
    """
    return summarize(
        orders,
        "ip_num",
        f"{bucket_number('arrived_at', gap_seconds)} AS slot",
        started_at="min(arrived_at)",
        ended_at="max(arrived_at)",
        orders="count(*)",
        amount=total("fee"),
    ).drop("slot")


def merge_sessions(
    sessions: DataFrame, gap_seconds: int, **extra_aggregates: str
) -> DataFrame:
    """Merge an IP address's partial or complete sessions that are at most ``gap_seconds`` apart.

    ``extra_aggregates`` are additional SQL aggregates over the input rows of each merged session.
    """
    window_spec = "PARTITION BY ip_num ORDER BY started_at, ended_at"
    prior_end_expr = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = project(
        sessions,
        "*",
        after_pause=f"started_at > {add_seconds(prior_end_expr, gap_seconds)}",
    )
    with_session_id = project(
        flagged, "*", session=f"count_if(after_pause) OVER ({window_spec})"
    )
    return summarize(
        with_session_id,
        "ip_num",
        "session",
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        orders="sum(orders)",
        amount=total("amount"),
        **extra_aggregates,
    ).drop("session")
