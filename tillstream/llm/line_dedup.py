"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Each document is a sequence of line ids, and ``suffix_array`` sorts the suffixes of all documents. Adjacent
suffixes whose longest common prefix (LCP) reaches a given depth form an *LCP interval*: all occurrences of
one repeat, whose length is the minimum LCP in the interval. Only the earliest occurrence is kept.

Lines are identified by 128 bits of their SHA-256, so the text itself is shuffled only once, to delete the runs.
"""

from pyspark.sql import DataFrame

from tillstream.frames import compute_once, project, summarize
from tillstream.llm.documents import WORD_PATTERN, join_annotations, with_doc_key
from tillstream.llm.suffix_array import (
    SEQUENCE_WINDOW,
    choose_block_width,
    build_suffix_array,
)
from tillstream.operators.skew import with_group_aggregates
from tillstream.storage import ScratchScope, materialize

# A run of blank lines with fewer characters than this is treated as a paragraph break, not a duplicate.
BLANK_RUN_CHARS = 20

_LINES_EXPR = r"split(text, '\n')"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int | None = None
) -> DataFrame:
    """Remove every run of lines that also starts earlier in the input.

    Occurrences are ordered by document id, then by line position. By default every later duplicate of a
    non-blank line is removed, regardless of length. A blank line (empty or only ASCII whitespace) is removed
    only within a repeat that has a non-blank line or at least ``BLANK_RUN_CHARS`` characters. To keep short
    repeats, require runs of at least ``min_lines`` lines and ``min_chars`` characters, counting each line
    ending as one character.

    Lines are split on line feeds and compared without normalisation. Returns one row per document with
    ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``runs``: the maximal repeated runs,
    from ``start`` (inclusive) to ``stop`` (exclusive), which may overlap.

    Null and empty texts have no lines and produce an empty text. Among rows that share an id, including
    duplicate rows, one is treated as the earliest. Null ids sort last. Empty input returns no rows, and other
    columns are ignored.
    """
    docs = with_doc_key(docs)
    weight_expr = "length(line) + 1"
    if min_chars is None:
        min_chars = BLANK_RUN_CHARS
        weight_expr = f"IF(line RLIKE {WORD_PATTERN}, {BLANK_RUN_CHARS}, {weight_expr})"
    with ScratchScope() as scratch:
        lines = docs.filter("text != ''").selectExpr(
            "doc_key", f"posexplode({_LINES_EXPR}) AS (position, line)"
        )
        digest_expr = "unhex(left(sha2(line, 256), 32))"
        line_hashes = materialize(
            project(lines, "doc_key", "position", value=digest_expr, weight=weight_expr)
        )
        suffixes = build_suffix_array(line_hashes)
        intervals = _assign_lcp_intervals(
            _explode_depths(suffixes, min_lines, min_chars),
            choose_block_width(suffixes),
        )
        runs = scratch.export(_find_repeated_runs(intervals))
    return _delete_runs(join_annotations(docs, runs, "left"))


def _explode_depths(suffixes: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Explode each suffix into one row per ``depth``, in lines, at which its interval can trigger a deletion.

    Depths range from the shortest run that meets the thresholds to the longest that would not meet them
    without its first line. Longer repeats are covered by the next suffix.
    """
    position_window = f"{SEQUENCE_WINDOW} ORDER BY position"
    lookahead_window = f"{SEQUENCE_WINDOW} ORDER BY offset RANGE BETWEEN CURRENT ROW AND {max(min_chars - 1, 0)} FOLLOWING"
    min_depth_expr = f"IF(sum(weight) OVER ({lookahead_window}) >= {min_chars}, greatest({min_lines}, count(*) OVER ({lookahead_window})), NULL)"
    offsets_df = project(
        suffixes, "*", offset=f"sum(weight) OVER ({position_window}) - weight"
    )
    depth_bounds = project(
        project(offsets_df, "*", shortest=min_depth_expr),
        "*",
        longest=f"least(greatest(shortest, nvl(lead(shortest) OVER ({position_window}), stop)), stop - position)",
    )
    depth_expr = "explode(sequence(shortest, longest))"
    return project(
        depth_bounds.filter("shortest <= longest"),
        "doc_key",
        "position",
        "rank",
        "lcp",
        depth=depth_expr,
    )


def _assign_lcp_intervals(suffixes: DataFrame, block_width: int) -> DataFrame:
    """Assign each suffix to its LCP interval at each ``depth``, identified by the interval's ``first_rank``.

    An interval can span any number of blocks of ``block_width`` ranks. One row per block and depth carries the
    latest interval start forward. Joining these rows reuses the shuffle already needed to co-locate each block.
    """
    boundaries_df = materialize(
        project(
            suffixes,
            "*",
            opening="IF(lcp < depth, rank, NULL)",
            block=f"rank DIV {block_width}",
        )
    )
    carried_starts = project(
        summarize(boundaries_df, "depth", "block", opening="max(opening)"),
        "depth",
        "block",
        carried=f"max(opening) OVER (PARTITION BY depth ORDER BY block {_PRECEDING_ROWS_FRAME})",
    )
    intervals = project(
        boundaries_df.join(carried_starts.hint("shuffle_hash"), ["depth", "block"]),
        *("doc_key", "position", "depth"),
        shared="IF(opening IS NULL, lcp, NULL)",
        first_rank="coalesce(max(opening) OVER (PARTITION BY depth, block ORDER BY rank), carried)",
    )
    return materialize(intervals)


def _find_repeated_runs(suffixes: DataFrame) -> DataFrame:
    """Return each document's ``runs`` that duplicate an earlier run and are not contained in another such run."""
    location_expr = "struct(doc_key, position)"
    occurrences = with_group_aggregates(
        suffixes,
        ["depth", "first_rank"],
        earliest=f"min({location_expr})",
        length="min(shared)",
    )
    duplicate_runs = project(
        occurrences.filter(f"{location_expr} != earliest"),
        "doc_key",
        start="position",
        stop="position + length",
    )
    prev_max_stop_expr = (
        f"max(stop) OVER (PARTITION BY doc_key ORDER BY start {_PRECEDING_ROWS_FRAME})"
    )
    maximal_runs = project(duplicate_runs, "*", reached=prev_max_stop_expr).filter(
        "stop > nvl(reached, 0)"
    )
    return summarize(
        maximal_runs, "doc_key", runs="sort_array(collect_list(struct(start, stop)))"
    )


def _delete_runs(docs: DataFrame) -> DataFrame:
    """Remove the lines covered by ``runs``, whose starts and stops must both be in ascending order."""
    annotated_df = project(docs, "doc_id", "text", runs="nvl(runs, array())")
    lines_df = compute_once(
        annotated_df, lines=f"IF(text = '', array(), {_LINES_EXPR})"
    )
    gaps_expr = """zip_with(array_prepend(runs.stop, 0), array_append(runs.start, size(lines)),
        (after, before) -> slice(lines, after + 1, greatest(before - after, 0)))"""
    return compute_once(lines_df, kept=f"flatten({gaps_expr})").selectExpr(
        "doc_id",
        r"array_join(kept, '\n') AS text",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(size(lines) - size(kept) AS BIGINT) AS n_removed",
        "runs",
    )
