"""Substring deduplication: remove passages that occurred earlier in the corpus, using seed-and-extend.

1. *Winnowing* (Schleimer, Wilkerson and Aiken, 2003) selects the minimum-hash word n-gram in each window
   as its *anchor*. Identical windows select the same anchor, so no duplicate is missed.
2. Each occurrence of an anchor is joined only to the first occurrence, avoiding an all-pairs join. The
   resulting *seeds* form a chain when they are consecutive in both documents.
3. Each chain's passage is fetched from the earlier document and extended word by word in both directions.
   Maximal matches at least one window long are kept.
4. A window can differ from the context of its anchor's first occurrence yet match a later one. This
   requires a *contested* anchor, one that occurs at least three times. These windows are matched against
   each other by 128-bit hash, which makes the result exact.
"""

from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.llm.arrays import map_batches
from tillstream.llm.documents import join_annotations, get_doc_id_type, with_doc_key
from tillstream.llm.seed_extension import SeedExtension, remove_spans
from tillstream.operators.skew import salted_join, with_group_aggregates
from tillstream.storage import ScratchScope, materialize

# To limit skew, split a frequently duplicated source's chains into rows of about this many documents each.
DOCUMENTS_PER_REQUEST = 64

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_WINDOWS_TYPE = "array<struct<position: bigint, high: bigint, low: bigint>>"
_PASSAGE_SCHEMA = "doc_key bigint, contested boolean, first int, last int, places array<int>, passage string"
_EXTENSION_SCHEMA = (
    f"doc_key bigint, matches {_SPANS_TYPE}, open_windows {_WINDOWS_TYPE}"
)
_FIRST_OCCURRENCE_EXPR = "min(struct(doc_key, position))"
_IS_LATER_OCCURRENCE = "struct(doc_key, position) != earliest"


def remove_repeated_passages(
    docs: DataFrame, matcher: SeedExtension = SeedExtension()
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the input.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII whitespace and
    compared without normalization. Returns one row per document with ``doc_id``, the remaining ``text``
    (original whitespace preserved), ``n_words``, ``n_removed``, and the maximal ``removed`` word spans.

    Null text is treated as empty, and text shorter than a window is unchanged. Among rows that share an id,
    including duplicate rows, one is treated as the earlier; null ids sort last. Empty input returns no
    rows, and other columns are ignored.
    """
    docs = with_doc_key(docs)
    with ScratchScope() as scratch:
        spans = scratch.export(
            _find_repeated_spans(docs.select("doc_key", "text"), matcher)
        )
    docs_with_spans = join_annotations(docs, spans, "left").select(
        "doc_id", "text", "spans"
    )
    schema = f"doc_id {get_doc_id_type(docs)}, text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}"
    return map_batches(docs_with_spans, remove_spans, schema)


def _find_repeated_spans(docs: DataFrame, matcher: SeedExtension) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    extended = _extend(docs, _build_seed_chains(docs, matcher), matcher)
    open_windows = extended.selectExpr("doc_key", "inline(open_windows)")
    duplicate_windows = with_group_aggregates(
        open_windows, ["high", "low"], earliest=_FIRST_OCCURRENCE_EXPR
    ).filter(_IS_LATER_OCCURRENCE)
    window_spans = project(
        duplicate_windows,
        "doc_key",
        start="position",
        stop=f"position + {matcher.window_words}",
    )
    spans = extended.selectExpr("doc_key", "inline(matches)").unionByName(window_spans)
    return summarize(spans, "doc_key", spans="collect_list(struct(start, stop))")


def _build_seed_chains(docs: DataFrame, matcher: SeedExtension) -> DataFrame:
    """Build lists of seed ``chains``, grouped by the earlier document they reference (``source_key``).

    Each chain holds the source positions of its ``first`` and ``last`` seed, the later document's key, and
    ``shifts``: the position offsets from the source, one per occurrence of the chain in the later document.
    """
    with ScratchScope() as scratch:
        anchors = materialize(
            map_batches(
                docs, matcher.anchors, "anchor bigint, doc_key bigint, position int"
            )
        )
        seeds = project(
            with_group_aggregates(
                anchors, ["anchor"], earliest=_FIRST_OCCURRENCE_EXPR, uses="count(*)"
            ).filter(_IS_LATER_OCCURRENCE),
            "doc_key",
            "uses",
            source_key="earliest.doc_key",
            seed="earliest.position",
            shift="position - earliest.position",
        ).repartition("doc_key")
        alignment_window = (
            "OVER (PARTITION BY doc_key, source_key, shift ORDER BY seed)"
        )
        flagged_seeds = project(
            seeds,
            "*",
            is_far=f"seed - lag(seed) {alignment_window} > {matcher.window_words + matcher.flank}",
        )
        chained_seeds = project(
            flagged_seeds, "*", chain_no=f"count_if(is_far) {alignment_window}"
        )
        pair_keys = "doc_key", "source_key"
        chains = summarize(
            chained_seeds,
            *pair_keys,
            "shift",
            "chain_no",
            first="min(seed)",
            last="max(seed)",
            uses="max(uses)",
        )
        chains = summarize(
            chains,
            *pair_keys,
            "first",
            "last",
            shifts="collect_list(shift)",
            uses="max(uses)",
        )
        requests = summarize(
            chains,
            "source_key",
            f"pmod(hash(doc_key), ceil(uses / {DOCUMENTS_PER_REQUEST})) AS request_no",
            chains="collect_list(struct(doc_key, first, last, shifts, uses > 2 AS contested))",
        )
        return scratch.export(requests)


def _extend(docs: DataFrame, chains: DataFrame, matcher: SeedExtension) -> DataFrame:
    with ScratchScope() as scratch:
        source_docs = salted_join(
            chains, docs.toDF("source_key", "text"), ["source_key"]
        )
        passages = materialize(
            map_batches(source_docs, matcher.passages, _PASSAGE_SCHEMA)
        )
        passages_by_doc = summarize(
            passages, "doc_key", passages="collect_list(struct(* EXCEPT (doc_key)))"
        )
        return scratch.export(
            map_batches(
                docs.join(passages_by_doc.hint("merge"), "doc_key"),
                matcher.extend,
                _EXTENSION_SCHEMA,
            )
        )
