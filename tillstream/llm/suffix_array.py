"""Build a generalized suffix array and longest common prefix (LCP) array with built-in Spark functions.

A *suffixes* table has one row per element: ``doc_key`` and ``position`` locate it, and ``stop`` is the end
of its sequence. Each sequence has a unique sentinel (``end_mark``) that sorts before all symbols, so no
two suffixes are equal.

Prefix doubling (Manber and Myers, 1993) groups suffixes by their first ``depth`` symbols. A suffix's
``rank`` is its group's start index in the suffix array, and ``size`` is the group size. Each iteration
splits the groups by the rank ``depth`` positions ahead, doubling the depth. Sequences whose suffixes are
all in singleton groups are excluded from later iterations, so the working set shrinks quickly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize, union_all
from tillstream.operators.prefix_sums import with_prefix_sums
from tillstream.operators.skew import salted_join
from tillstream.session import get_shuffle_partitions
from tillstream.storage import ScratchScope, materialize

# Larger groups are ranked from counts across many tasks instead of being sorted in a single task.
MAX_SORTED_GROUP = 256

SEQUENCE_WINDOW = "PARTITION BY doc_key, stop"

_STATIC_COLUMNS = (
    "doc_key",
    "position",
    "stop",
    "end_mark",
    "weight",
    "symbol",
    "symbol_before",
)


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Build the suffix array from materialized ``elements`` (``doc_key``, ``position``, ``value``, ``weight``).

    A value that occurs only once cannot be part of a repeat, so it is dropped and terminates its sequence.
    Returns ``doc_key``, ``position``, ``stop``, ``weight``, ``symbol`` (an order-preserving id for the value),
    ``rank`` (the zero-based suffix array index) and ``lcp`` (the common prefix length with the previous suffix).
    """
    with ScratchScope() as scratch:
        return scratch.export(
            _with_lcp(_sort_by_prefix_doubling(_build_initial_groups(elements)))
        )


def choose_block_width(suffixes: DataFrame) -> int:
    """Return a block width of about sqrt(n) ranks, keeping both the block size and the block count small."""
    return math.isqrt(suffixes.count()) + 1


def _build_initial_groups(elements: DataFrame) -> DataFrame:
    repeated_values = materialize(
        summarize(elements, "value", size="count(*)").filter("size > 1")
    )
    symbols = with_prefix_sums(repeated_values, ["value"], rank="size")
    segmented = project(
        salted_join(elements, symbols, ["value"]).drop("value"),
        "*",
        stretch="position - row_number() OVER (PARTITION BY doc_key ORDER BY position)",
    )
    segment_window = "PARTITION BY doc_key, stretch"
    return project(
        project(segmented, "*", serial="monotonically_increasing_id()"),
        "* EXCEPT (stretch, serial)",
        stop=f"max(position) OVER ({segment_window}) + 1",
        end_mark=f"-1 - max(serial) OVER ({segment_window})",
        symbol="rank",
        symbol_before=f"lag(rank) OVER ({segment_window} ORDER BY position)",
        split_depth="0",
    )


def _sort_by_prefix_doubling(groups: DataFrame) -> DataFrame:
    """Double the depth until all ranks are unique. ``split_depth`` is the depth at which a rank last changed."""
    with ScratchScope() as scratch:
        suffixes, depth = materialize(project(groups, "*", is_open="true")), 1
        block_width = choose_block_width(suffixes)
        converged_dfs = []
        while (
            max_group_size := suffixes.selectExpr("nvl(max(size), 1)").first()[0]
        ) > 1:
            converged_dfs.append(suffixes.filter("NOT is_open"))
            rank_pairs = project(
                suffixes.filter("is_open"),
                "* EXCEPT (is_open)",
                next=f"coalesce(lead(rank, {depth}) OVER ({SEQUENCE_WINDOW} ORDER BY position), end_mark)",
                is_open=f"max(size) OVER ({SEQUENCE_WINDOW}) > 1",
            )
            with ScratchScope() as iteration_scratch:
                if max_group_size > MAX_SORTED_GROUP:
                    rank_pairs, is_small = (
                        materialize(rank_pairs),
                        F.col("size") <= MAX_SORTED_GROUP,
                    )
                    ranked = union_all(
                        [
                            _rank_within_groups(rank_pairs.filter(is_small)),
                            _rank_within_large_groups(
                                rank_pairs.filter(~is_small), block_width
                            ),
                        ]
                    )
                else:
                    ranked = _rank_within_groups(rank_pairs)
                updated_suffixes = ranked.selectExpr(
                    *_STATIC_COLUMNS,
                    "is_open",
                    "rank + ahead AS rank",
                    "tied AS size",
                    f"IF(ahead > 0, {depth}, split_depth) AS split_depth",
                )
                suffixes, depth = iteration_scratch.export(updated_suffixes), 2 * depth
        return scratch.export(
            union_all([*converged_dfs, suffixes])
            .drop("end_mark", "is_open", "size")
            .hint("rebalance")
        )


def _rank_within_groups(rank_pairs: DataFrame) -> DataFrame:
    """Add the number of suffixes in the same group with a lower (``ahead``) or equal (``tied``) ``next`` value."""
    group_window = "OVER (PARTITION BY rank ORDER BY next)"
    return project(
        rank_pairs,
        "*",
        ahead=f"rank() {group_window} - 1L",
        tied=f"count(*) {group_window} - rank() {group_window} + 1",
    )


def _rank_within_large_groups(rank_pairs: DataFrame, block_width: int) -> DataFrame:
    """Like ``_rank_within_groups``, but sum salted counts within blocks of ``next`` and then across blocks."""
    num_salts_expr = f"least(ceil(size / {MAX_SORTED_GROUP}), {get_shuffle_partitions(rank_pairs.sparkSession)})"
    salted = project(
        rank_pairs, "*", salt=f"pmod(hash(doc_key, position), {num_salts_expr})"
    )
    partial_counts = project(
        summarize(salted, "rank", "next", "salt", n="count(*)"),
        "*",
        block=f"(next - pmod(next, {block_width}))",
    )
    block_offsets = project(
        summarize(partial_counts, "rank", "block", n="sum(n)"),
        "rank",
        "block",
        before="sum(n) OVER (PARTITION BY rank ORDER BY block) - n",
    )
    block_window = "PARTITION BY rank, block ORDER BY next"
    tie_count_expr = f"sum(n) OVER ({block_window} RANGE CURRENT ROW)"
    rank_offsets = project(
        partial_counts.join(block_offsets, ["rank", "block"]),
        "rank",
        "next",
        "salt",
        ahead=f"before + sum(n) OVER ({block_window}) - {tie_count_expr}",
        tied=tie_count_expr,
    )
    return salted.join(rank_offsets, ["rank", "next", "salt"]).drop("salt")


def _with_lcp(suffixes: DataFrame) -> DataFrame:
    """Add the ``lcp`` column, which is at least ``split_depth`` and less than twice that.

    If these bounds don't determine it and both adjacent suffixes are preceded by the same symbol, the LCP
    is one less than at the previous position (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining
    pairs are compared symbol by symbol, for O(n log n) comparisons in total.
    """
    predecessors = project(
        suffixes,
        rank="rank + 1",
        other="struct(doc_key, position, stop, symbol_before)",
    )
    pairs = project(
        suffixes.join(predecessors, "rank", "left"),
        "*",
        bound="least(greatest(2 * split_depth - 1, 0), stop - position, other.stop - other.position)",
        follows="nvl(symbol_before = other.symbol_before, false)",
    )
    pairs = materialize(pairs)
    irreducible_pairs = pairs.filter("bound > split_depth AND NOT follows")
    probes = project(
        irreducible_pairs, "*", step="explode(sequence(split_depth, bound - 1))"
    ).selectExpr(
        "struct(doc_key, position, bound) AS pair",
        "step",
        "stack(2, doc_key, position + step, other.doc_key, other.position + step) AS (doc_key, position)",
    )
    probed_symbols = probes.join(
        suffixes.select("doc_key", "position", "symbol"), ["doc_key", "position"]
    )
    comparisons = summarize(
        probed_symbols, "pair", "step", differ="min(symbol) != max(symbol)"
    ).select("pair.*", "step", "differ")
    irreducible_lcps = summarize(
        comparisons, "doc_key", "position", measured="min(IF(differ, step, bound))"
    )
    prefix_end_expr = "position + IF(bound > split_depth, measured, split_depth)"
    return project(
        pairs.join(irreducible_lcps, ["doc_key", "position"], "left"),
        *("doc_key", "position", "stop", "weight", "symbol", "rank"),
        lcp=f"last({prefix_end_expr}, true) OVER ({SEQUENCE_WINDOW} ORDER BY position) - position",
    )
