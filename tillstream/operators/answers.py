"""Match submitted recharges to their notifications without a many-to-many join.

A request with n submits and m notifications would produce n * m rows in a plain join. Its
notifications are first aggregated into time intervals, so each submit is checked against only
a few rows.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.functions.times import bucket_number, add_seconds
from tillstream.operators.skew import salted_join


def build_answer_intervals(
    notifications: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the time intervals in which a submit of ``answered_id`` counts as answered.

    The intervals are exact: notifications less than twice the tolerance apart have overlapping windows.
    """
    return summarize(
        notifications,
        "request_id AS answered_id",
        f"{bucket_number('arrived_at', 2 * tolerance_seconds)} AS slot",
        covered_from=add_seconds("min(arrived_at)", -tolerance_seconds),
        covered_to=add_seconds("max(arrived_at)", tolerance_seconds),
    ).drop("slot")


def _join_answer_intervals(
    submits: DataFrame, intervals: DataFrame, tolerance_seconds: int, is_answered: bool
) -> DataFrame:
    """Filter submits by answer status, joining on request id and time bucket and salting skewed keys."""
    bucket_seconds = 8 * tolerance_seconds
    first_bucket = bucket_number("covered_from", bucket_seconds)
    last_bucket = bucket_number("covered_to", bucket_seconds)
    exploded_df = project(
        intervals,
        "*",
        request_id="answered_id",
        stretch=f"explode(sequence({first_bucket}, {last_bucket}))",
    )
    bucketed_intervals_df = summarize(
        exploded_df,
        "request_id",
        "stretch",
        covers="collect_set(struct(covered_from, covered_to))",
    )
    bucketed_submits_df = project(
        submits, "*", stretch=bucket_number("arrived_at", bucket_seconds)
    )
    is_covered = "nvl(exists(covers, c -> arrived_at >= c.covered_from AND arrived_at <= c.covered_to), false)"
    joined_df = salted_join(
        bucketed_submits_df, bucketed_intervals_df, ["request_id", "stretch"], "left"
    )
    return joined_df.filter(f"{is_covered} = {is_answered}").select(*submits.columns)


def filter_answered_submits(
    submits: DataFrame, intervals: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return submits that arrived within one of their request's intervals from ``build_answer_intervals``."""
    return _join_answer_intervals(
        submits, intervals, tolerance_seconds, is_answered=True
    )


def unanswered(
    submits: DataFrame, intervals: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return submits that arrived outside all of their request's intervals from ``build_answer_intervals``."""
    return _join_answer_intervals(
        submits, intervals, tolerance_seconds, is_answered=False
    )
