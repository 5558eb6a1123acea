"""Validate IP address rule files and look up the range that contains an address.

Ranges are compared within fixed-size blocks of the address space. This turns a range join into an
equi-join and lets every sort run per block, so no step needs all rules in a single task.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import compute_once, project, summarize, union_all
from tillstream.functions.addresses import MAX_IPV4_ADDRESS, parse_address_number
from tillstream.operators.lookup import Lookup, estimate_size_bytes, size_bound_expr
from tillstream.storage import materialize

logger = logging.getLogger(__name__)

SORT_BLOCK_SIZE = 1 << 24
JOIN_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class AddressRules:
    """A validated snapshot of the rule file."""

    ranges: DataFrame
    """The usable rules (line_no, lo, hi, province), of which no two share an address."""

    left_out: DataFrame
    """The rejected lines (line_no, reason, line_text), with ``lo`` and ``hi`` where parseable."""

    index: Lookup
    """The usable rules, indexed by block for ``with_address_province``."""

    block: int
    """The number of addresses in a block of the index."""


def check_rules(lines: DataFrame) -> DataFrame:
    """Parse rule lines, adding ``lo``, ``hi``, ``province`` and a ``reason`` that is null if valid.

    Lines are pipe-delimited; fields 2 and 3 are the inclusive bounds and field 6 is the province.
    A line is 'malformed' if these are missing or unparseable, or if the bounds are reversed. It is
    'overlapping' if it shares an address with an earlier well-formed line, ordered by ``lo`` and
    ``line_no``; keeping it would double-count the orders from those addresses.
    """
    parsed_df = compute_once(
        compute_once(lines, parts=r"split(line_text, r'\|')"),
        lo=parse_address_number("get(parts, 2)"),
        hi=parse_address_number("get(parts, 3)"),
        province="get(parts, 6)",
    )
    is_well_formed = "coalesce(lo <= hi AND province != '', false)"
    # Explode each rule into every block it spans and keep the result from its first block. Malformed
    # lines get negative block numbers, so they are never compared with well-formed rules.
    blocks_expr = f"""if({is_well_formed},
        sequence(lo div {SORT_BLOCK_SIZE}, hi div {SORT_BLOCK_SIZE}), array(-1 - abs(line_no)))"""
    exploded_df = parsed_df.selectExpr(
        "*", f"posexplode({blocks_expr}) AS (visit, block)"
    )
    reason_expr = f"""CASE
        WHEN NOT {is_well_formed} THEN 'malformed'
        WHEN lo <= max(hi) OVER (
            PARTITION BY block ORDER BY lo, line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) THEN 'overlapping'
    END"""
    checked_df = project(exploded_df, "* EXCEPT (parts, block)", reason=reason_expr)
    return checked_df.filter("visit = 0").drop("visit")


def load_rules(lines: DataFrame, block_size: int = JOIN_BLOCK_SIZE) -> AddressRules:
    """Eagerly read and validate a rule file once, and log the number of rejected lines.

    An address is compared with every rule in its block, so use a smaller ``block_size`` for very narrow ranges.
    """
    rejected_text_expr = "if(reason IS NULL, NULL, line_text)"
    checked_df = materialize(
        project(
            check_rules(lines), "* EXCEPT (line_text)", line_text=rejected_text_expr
        )
    )
    num_malformed, num_overlapping, index_bytes = checked_df.selectExpr(
        "count_if(reason = 'malformed')",
        "count_if(reason = 'overlapping')",
        size_bound_expr(
            "province", f"if(reason IS NULL, {_block_count_expr(block_size)}, 0)"
        ),
    ).first()
    if num_malformed or num_overlapping:
        logger.warning(
            "address rules left out: %d malformed, %d overlapping",
            num_malformed,
            num_overlapping,
        )
    ranges = checked_df.filter("reason IS NULL").select(
        "line_no", "lo", "hi", "province"
    )
    rejected_df = checked_df.filter("reason IS NOT NULL").select(
        "line_no", "reason", "line_text", "lo", "hi"
    )
    index = Lookup(
        _explode_ranges_by_block(ranges, "province", block_size), index_bytes
    )
    return AddressRules(ranges, rejected_df, index, block_size)


def _block_count_expr(block_size: int) -> str:
    return f"hi div {block_size} - lo div {block_size} + 1"


def _explode_ranges_by_block(
    ranges: DataFrame, value_expr: str, block_size: int
) -> DataFrame:
    """Explode each range into one row for every block it spans.

    For disjoint ranges this adds at most one row per block, regardless of range width.
    """
    return project(
        ranges,
        range_block=f"explode(sequence(lo div {block_size}, hi div {block_size}))",
        range_lo="lo",
        range_hi="hi",
        range_value=value_expr,
    )


def _join_ip_ranges(df: DataFrame, index: Lookup, block_size: int) -> DataFrame:
    """Add the ``range_value`` of the range containing ``ip_num``, or null if there is no match."""
    condition = f"ip_num div {block_size} = range_block AND ip_num BETWEEN range_lo AND range_hi"
    return index.attach(df, condition).drop("range_block", "range_lo", "range_hi")


def with_address_province(
    df: DataFrame, rules: AddressRules, output_col: str = "province"
) -> DataFrame:
    """Add the province for each row's ``ip_num``, or '' if no rule matches. All rows are preserved."""
    province_expr = f"coalesce(range_value, '') AS {output_col}"
    return _join_ip_ranges(df, rules.index, rules.block).selectExpr(
        "* EXCEPT (range_value)", province_expr
    )


def join_address_gaps(df: DataFrame, rules: AddressRules) -> DataFrame:
    """Return the rows whose ``ip_num`` matches no rule, joined to the gap that contains it."""
    gaps_df = materialize(find_address_gaps(rules.ranges))
    gap_expr = "struct(lo AS gap_lo, hi AS gap_hi, province_below, province_above)"
    index_bytes = estimate_size_bytes(
        gaps_df, f"string({gap_expr})", _block_count_expr(rules.block)
    )
    joined_df = _join_ip_ranges(
        df,
        Lookup(_explode_ranges_by_block(gaps_df, gap_expr, rules.block), index_bytes),
        rules.block,
    )
    return joined_df.filter("range_value IS NOT NULL").selectExpr(
        "* EXCEPT (range_value)", "range_value.*"
    )


def _with_preceding_max(
    ranges: DataFrame, value_expr: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_expr`` over all ranges with a lower ``lo``.

    Each block is sorted independently and joined to the maximum of all preceding blocks. The
    broadcast table of these maxima has one row per block, 257 at most.
    """
    end_block = (MAX_IPV4_ADDRESS + 1) // SORT_BLOCK_SIZE + 1
    bucketed_df = project(ranges, "*", block=f"lo div {SORT_BLOCK_SIZE}")
    block_max_df = summarize(bucketed_df, "block", earlier=f"max({value_expr})")
    exploded_df = project(
        block_max_df, "earlier", block=f"explode(sequence(block + 1, {end_block}))"
    )
    preceding_max_df = summarize(exploded_df, "block", earlier="max(earlier)")
    window_max_expr = f"""max({value_expr}) OVER (
        PARTITION BY block ORDER BY lo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return bucketed_df.join(F.broadcast(preceding_max_df), "block", "left").selectExpr(
        "* EXCEPT (block, earlier)",
        f"greatest(earlier, {window_max_expr}) AS {output_col}",
    )


def _with_previous_rule(ranges: DataFrame) -> DataFrame:
    """Append a sentinel row just past the last address and add each row's previous rule as ``below``."""
    sentinel_df = ranges.sparkSession.range(1).selectExpr(
        f"{MAX_IPV4_ADDRESS + 1} AS lo"
    )
    rule_expr = "if(hi IS NULL, NULL, struct(hi, province))"
    return _with_preceding_max(union_all([ranges, sentinel_df]), rule_expr, "below")


def _find_preceding_gaps(rules_df: DataFrame) -> DataFrame:
    return project(
        rules_df,
        lo="coalesce(below.hi + 1, 0)",
        hi="lo - 1",
        province_below="below.province",
        province_above="province",
    ).filter("lo <= hi")


def find_address_gaps(ranges: DataFrame) -> DataFrame:
    """Return the maximal ranges (lo, hi) of uncovered addresses, with their adjacent provinces."""
    return _find_preceding_gaps(_with_previous_rule(ranges))


def build_address_map(ranges: DataFrame) -> DataFrame:
    """Map the full address space, merging adjacent ranges of the same province and using '' for gaps.

    The ``rules`` column is the number of rules merged into each range.
    """
    rules_df = materialize(_with_previous_rule(ranges))
    range_starts_df = project(
        rules_df.filter("hi IS NOT NULL"),
        "*",
        start="if(below.hi + 1 = lo AND below.province = province, NULL, lo)",
    )
    merged_ranges_df = summarize(
        _with_preceding_max(range_starts_df, "start", "earlier_start"),
        "coalesce(start, earlier_start) AS lo",
        "province",
        hi="max(hi)",
        rules="count(*)",
    )
    gaps_df = project(
        _find_preceding_gaps(rules_df), "lo", "hi", province="''", rules="0L"
    )
    return union_all([gaps_df, merged_ranges_df])
