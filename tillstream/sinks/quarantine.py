"""The table in which invalid records wait to be repaired and sent again."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.frames import (
    cached,
    compact_partitions,
    project,
    summarize,
    compute_global_aggregates,
)
from tillstream.operators.decode import rejected, valid
from tillstream.sinks.tables import BatchTable
from tillstream.sources.topics import RECORD_COLUMNS, RECORD_SCHEMA


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch split into valid and rejected records. A field is None if it has no records."""

    valid: DataFrame | None
    rejected: DataFrame | None


def open_quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the quarantine table, which stores raw records with their feed and rejection reason."""
    return BatchTable(spark, path, f"feed string, reason string, {RECORD_SCHEMA}")


@contextmanager
def screened(
    checked: DataFrame, feed: str | None, *columns: str
) -> Iterator[ValidatedBatch]:
    """Yield a batch's valid and rejected records, cached so they are decoded only once for all sinks.

    The cache holds ``columns`` and each record's position, plus the payload of invalid records only.
    For a batch that spans several feeds, pass None as ``feed`` and include a ``feed`` column in ``columns``.
    """
    batch_df = project(
        checked,
        "seq",
        "partition_no",
        "arrived_at",
        "reason",
        *columns,
        payload="if(reason IS NULL, NULL, payload)",
    )
    with cached(batch_df):
        record_count, invalid_count = compute_global_aggregates(
            batch_df.select("reason"), records="count(*)", invalid="count(reason)"
        ).values()
        rejected_df = (
            project(rejected(batch_df), "*", feed=f"'{feed}'")
            if feed
            else rejected(batch_df)
        ).hint("rebalance")
        yield ValidatedBatch(
            valid(batch_df).drop("payload") if record_count > invalid_count else None,
            rejected_df if invalid_count else None,
        )


def with_reject_column(checked: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the valid records, and each invalid record whole in ``reject``.

    An aggregation that also groups by ``reject`` so passes them on, and the feed is decoded only once.
    """
    column_exprs = {column: f"IF(reason IS NULL, {column}, NULL)" for column in columns}
    return project(
        checked,
        **column_exprs,
        reject=f"IF(reason IS NULL, NULL, struct(reason, {', '.join(RECORD_COLUMNS)}))",
    )


def split_rejects(aggregated_df: DataFrame, feed: str) -> ValidatedBatch:
    """Split a cached aggregation of ``with_reject_column`` output into valid groups and rejected records."""
    group_count, invalid_count = compute_global_aggregates(
        aggregated_df.select("reject"), groups="count(*)", invalid="count(reject)"
    ).values()
    aggregated_df = compact_partitions(aggregated_df, group_count)
    rejected_df = aggregated_df.filter("reject IS NOT NULL").select("reject").distinct()
    return ValidatedBatch(
        (
            aggregated_df.filter("reject IS NULL").drop("reject")
            if group_count > invalid_count
            else None
        ),
        project(rejected_df, "reject.*", feed=f"'{feed}'") if invalid_count else None,
    )


@contextmanager
def summed(
    checked: DataFrame, feed: str, keys: Sequence[str], sums: Mapping[str, str]
) -> Iterator[ValidatedBatch]:
    """Like ``screened``, but aggregate valid records by ``keys`` into ``sums`` and a ``messages`` count."""
    df = with_reject_column(checked, *keys, *sums)
    with cached(
        summarize(df, *keys, "reject", **sums, messages="count(*)")
    ) as aggregated_df:
        yield split_rejects(aggregated_df, feed)


def store_entries_to_quarantine_rows(entries: DataFrame) -> DataFrame:
    """Convert store entries with a rejection ``reason`` to quarantine rows with a JSON payload."""
    null_columns = dict.fromkeys(("seq", "partition_no", "arrived_at"), "NULL")
    return project(
        rejected(entries),
        "reason",
        feed="'store'",
        **null_columns,
        payload="to_json(struct(* EXCEPT (reason)))",
    )
