"""Skew-resistant joins and group aggregates for data dominated by a few hot keys.

Hot keys are detected from a small sample. Sampling only affects how rows are partitioned, never which
are included, so results are exact. The input is read more than once, so pass a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.session import get_shuffle_partitions

MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SPLIT = 100
SPLITS_PER_TASK = 2
SAMPLES_PER_SPLIT = 25


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table of any size that has few rows per key.

    Hot keys are salted across tasks in proportion to their row counts. Only the ``lookup`` rows for
    those keys are replicated; the table is never broadcast. ``how`` is 'inner', 'left', 'semi' or 'anti'.
    """
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup.hint("merge"), list(keys), how)

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        flagged = side.join(hot_keys, F.xxhash64(*keys) == F.col("busy_key"), "left")
        return project(flagged, "* EXCEPT (busy_key, busy_shares)", busy_salt=salt_expr)

    salted = add_salt(df, "IF(busy_shares IS NULL, 0, pmod(hash(*), busy_shares))")
    replicated = add_salt(lookup, "explode(sequence(0, coalesce(busy_shares, 1) - 1))")
    return salted.join(replicated.hint("merge"), [*keys, "busy_salt"], how).drop(
        "busy_salt"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add the SQL ``aggregates`` of each row's group as columns. The grouping ``keys`` must be non-null.

    Regular keys use window functions with a single shuffle. Hot keys use map-side aggregation, and
    their results, which must be of fixed size, are joined back with a broadcast join.
    """
    window_exprs = {
        name: f"{sql} OVER (PARTITION BY {', '.join(keys)})"
        for name, sql in aggregates.items()
    }
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return project(df, "*", **window_exprs)
    is_hot_key = F.xxhash64(*keys) == F.col("busy_key")
    hot_rows = df.join(hot_keys, is_hot_key, "semi")
    regular_rows = df.join(hot_keys, is_hot_key, "anti")
    hot_aggregates = F.broadcast(summarize(hot_rows, *keys, **aggregates))
    return project(regular_rows, "*", **window_exprs).unionByName(
        hot_rows.join(hot_aggregates, list(keys))
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and estimated split count of up to ``MAX_HOT_KEYS`` keys that exceed one split, or None."""
    total_rows = df.count()
    rows_per_split = max(
        total_rows / (SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)),
        MIN_ROWS_PER_SPLIT,
    )
    if total_rows <= rows_per_split:
        return None
    sample = df.sample(min(SAMPLES_PER_SPLIT / rows_per_split, 1.0), seed=0)
    hashed = sample.select(F.xxhash64(*keys).alias("busy_key"))
    split_counts = summarize(
        hashed, "busy_key", busy_shares=f"ceil(count(*) / {SAMPLES_PER_SPLIT})"
    )
    hot_keys = (
        split_counts.filter("busy_shares > 1")
        .orderBy(F.desc("busy_shares"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    values = ", ".join(
        f"({key_hash}L, {num_splits})" for key_hash, num_splits in hot_keys
    )
    return F.broadcast(
        df.sparkSession.sql(f"VALUES {values} AS busy(busy_key, busy_shares)")
    )
