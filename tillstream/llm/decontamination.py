"""Detect benchmark contamination in documents using only built-in Spark functions.

*Containment* is the fraction of a benchmark item's distinct word shingles that occur in a document.
MinHash estimates Jaccard similarity instead, which is tiny when the document is much longer than the
item. Following Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016), documents and items are therefore
partitioned by size, in powers of two. The size bounds of two partitions convert the containment threshold
into a minimum Jaccard similarity, which determines how many of a document's minimum hashes are probed.
Candidate pairs are then verified against the actual shingles.

Words are lowercased runs of letters and digits. An item shorter than the shingle width is treated as a
single shingle. Documents are also shingled at those shorter widths, so such an item matches wherever its
words appear consecutively.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.frames import compute_once, project, summarize
from tillstream.llm.documents import (
    semi_join_docs,
    join_annotations,
    with_doc_key,
    anti_join_docs,
)
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.skew import salted_join
from tillstream.storage import ScratchScope, materialize


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings: shingle width, containment threshold and maximum false negative rate of the sketches."""

    shingle_words: int = 5
    containment: float = 0.8
    miss_rate: float = 1e-6

    def item_hashes(self) -> int:
        """Return the item sketch size needed to include a match's lowest shared hash, given ``miss_rate``."""
        return (
            math.ceil(math.log(self.miss_rate / 2, 1 - self.containment))
            if self.containment < 1
            else 1
        )

    def document_hashes(self, max_doc_size: str, min_item_size: str) -> str:
        """Return SQL for the document sketch size, given the size bounds of the document and item partitions."""
        min_overlap = f"{self.containment}D * {min_item_size}"
        min_jaccard = (
            f"({min_overlap}) / ({max_doc_size} + {min_item_size} - {min_overlap})"
        )
        return f"CAST(least(ceil({-math.log(self.miss_rate / 2)}D / ({min_jaccard})), {max_doc_size}) AS INT)"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match, if any, for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. The best match is the item with the highest
    ``containment``, with ties broken by the smallest ``item_id``. Texts that are null or have no words
    never match. Rows of both tables are treated independently, even with null or duplicate ids, and texts
    are not truncated. An empty benchmark marks all documents clean, empty ``docs`` returns no rows, and
    other columns are ignored.
    """
    docs = with_doc_key(docs)
    with ScratchScope() as scratch:
        best_expr = "min(struct(-containment AS lack, item_key, item_id))"
        match_summary = summarize(
            _find_matches(docs, benchmark, config),
            "doc_key",
            items="count(*)",
            best=best_expr,
        )
        match_summary = scratch.export(match_summary)
    return project(
        join_annotations(docs, match_summary, "left"),
        "doc_id",
        contaminated="items IS NOT NULL",
        n_items="coalesce(items, 0)",
        item_id="best.item_id",
        containment="-best.lack",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags as contaminated, preserving all columns."""
    docs = with_doc_key(docs)
    with ScratchScope() as scratch:
        return anti_join_docs(
            docs,
            scratch.export(
                _find_matches(docs, benchmark, config).select("doc_key").distinct()
            ),
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentSearch
) -> DataFrame:
    """Return ``doc_key``, ``item_key``, ``item_id`` and the exact ``containment`` of every match."""
    items = with_doc_key(project(benchmark, "text", doc_id="item_id"))
    items = materialize(
        _split_into_words(project(items, "text", item_key="doc_key", item_id="doc_id"))
    )
    texts = docs.select("doc_key", "text")
    widths = _shingle_widths(items, config)
    candidates = materialize(
        _find_candidate_pairs(_split_into_words(texts), items, widths, config)
    )

    text_template = "array_join({}, ' ')"
    candidate_docs = _split_into_words(
        semi_join_docs(texts, materialize(candidates.select("doc_key").distinct()))
    )
    doc_shingles = project(
        candidate_docs,
        "doc_key",
        shingle=f"explode({_shingles_sql(text_template, *widths)})",
    )
    shingled_items = compute_once(
        items, shingles=_shingles_sql(text_template, config.shingle_words)
    ).drop("words")
    item_shingles = project(
        salted_join(candidates, shingled_items, ["item_key"]),
        "* EXCEPT (shingles)",
        size="size(shingles)",
        shingle="explode(shingles)",
    )
    shared_shingles = item_shingles.join(doc_shingles, ["doc_key", "shingle"])
    scores = summarize(
        shared_shingles,
        "doc_key",
        "item_key",
        "item_id",
        containment="count(*) / max(size)",
    )
    return scores.filter(f"containment >= {config.containment}D")


def _shingle_widths(items: DataFrame, config: ContainmentSearch) -> list[int]:
    """Return the configured shingle width, followed by the distinct word counts of shorter items."""
    short_widths = (
        project(items, width="size(words)")
        .filter(f"width < {config.shingle_words}")
        .distinct()
    )
    return [config.shingle_words, *sorted(row.width for row in short_widths.collect())]


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, widths: list[int], config: ContainmentSearch
) -> DataFrame:
    """Return the document-item pairs whose sketches, truncated to suit their size partitions, share a hash."""
    item_hashes = f"sort_array({_shingles_sql('xxhash64({})', config.shingle_words)})"
    doc_hashes = f"sort_array({_shingles_sql('xxhash64({})', *widths)})"
    index = project(
        compute_once(items, hashes=item_hashes),
        "item_key",
        item_floor="pow(2, floor(log2(size(hashes))))",
        item_hash=f"explode(slice(hashes, 1, {config.item_hashes()}))",
    )
    index = materialize(index)
    min_item_size = index.selectExpr("coalesce(min(item_floor), 1)").first()[0]

    hashed_docs = project(
        compute_once(docs, hashes=doc_hashes),
        "*",
        doc_ceiling="pow(2, ceil(log2(size(hashes))))",
    )
    sketch = f"slice(hashes, 1, {config.document_hashes('doc_ceiling', f'{min_item_size}D')})"
    probes = hashed_docs.selectExpr(
        "doc_key", "doc_ceiling", f"posexplode({sketch}) AS (depth, doc_hash)"
    )
    join_condition = f"""doc_hash = item_hash AND doc_ceiling >= {config.containment} * item_floor
        AND depth < {config.document_hashes("doc_ceiling", "item_floor")}"""
    hits = (
        Lookup(index, estimate_size_bytes(index))
        .attach(probes, join_condition)
        .filter("item_key IS NOT NULL")
    )
    return hits.select("doc_key", "item_key").distinct()


def _split_into_words(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array, dropping rows that have no words."""
    words_expr = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
    return compute_once(df, words=words_expr).filter("size(words) > 0").drop("text")


def _shingles_sql(template: str, *widths: int) -> str:
    """Return SQL for the distinct shingles of ``words`` at all ``widths``, each wrapped in ``template``."""

    def build_shingle_expr(width: int) -> str:
        starts = f"sequence(1, greatest(size(words) - {width - 1}, 1))"
        return (
            f"transform({starts}, i -> {template.format(f'slice(words, i, {width})')})"
        )

    return f"array_distinct(concat({', '.join(map(build_shingle_expr, widths))}))"
