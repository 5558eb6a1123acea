"""Exact deduplication using content-defined chunking.

A rolling hash determines chunk boundaries, so identical texts produce identical chunks. Each chunk is
identified by a short fingerprint. Chunks that share a fingerprint are compared byte by byte, and
collisions are resolved with a variant number. Each text is then represented by its sequence of verified
chunk identifiers (the ``recipe`` column), and equal sequences guarantee equal texts.

Text is shuffled only once, in bounded-size chunks that are already deduplicated map-side.
Later stages shuffle only the chunk sequences, which are about 1% of the size.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.llm.arrays import (
    GOLDEN_RATIO_64,
    Columns,
    split_at_offsets,
    map_batches,
    ranges,
    text_bytes,
)
from tillstream.llm.documents import get_doc_id_type, with_doc_key
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.skew import with_group_aggregates
from tillstream.storage import ScratchScope, materialize

_WINDOW_BYTES = 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, fingerprint_bits: int = 64
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``,
    ``kept`` and ``text_sha256``, the digest of the lowercased text. Neither ``chunk_bytes`` (the target
    chunk size) nor ``fingerprint_bits`` affects the result.

    Null and empty texts form one group. Exactly one row per group is kept, even among fully duplicate
    rows, and non-null ids take precedence over null ids. Empty input returns no rows, and other columns
    are ignored.
    """
    with ScratchScope() as scratch:
        chunks = chunk_documents(with_doc_key(docs), chunk_bytes, fingerprint_bits)
        chunk_sequences = materialize(
            _build_chunk_sequences(chunks, _resolve_fingerprint_collisions(chunks))
        )
        groups = with_group_aggregates(
            chunk_sequences,
            ["recipe"],
            keeper="max(struct(doc_id, doc_key))",
            group_size="count(*)",
        )
        result = groups.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "doc_key = keeper.doc_key AS kept",
            "text_sha256",
        )
        return scratch.export(result)


def chunk_documents(
    docs: DataFrame, chunk_bytes: int, fingerprint_bits: int = 64
) -> DataFrame:
    """Split keyed documents into chunks, indexed by byte ``position``. An empty text yields one empty chunk."""
    schema = f"doc_key bigint, doc_id {get_doc_id_type(docs)}, position int, content binary, text_sha256 string"
    chunks = map_batches(
        docs.select("doc_key", "doc_id", "text"),
        partial(_chunk_batch, chunk_bytes),
        schema,
    )
    return project(
        chunks,
        "*",
        fingerprint=f"shiftrightunsigned(xxhash64(content), {64 - fingerprint_bits})",
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> Lookup:
    """Assign variant numbers to distinct chunks that share a fingerprint."""
    collisions = summarize(
        chunks, "fingerprint", contents="collect_set(content)"
    ).filter("size(contents) > 1")
    variant_expr = "posexplode(sort_array(contents)) AS (variant, variant_content)"
    variants = materialize(
        collisions.selectExpr("fingerprint AS shared_fingerprint", variant_expr)
    )
    return Lookup(variants, estimate_size_bytes(variants, "variant_content"))


def _build_chunk_sequences(chunks: DataFrame, variants: Lookup) -> DataFrame:
    resolved_chunks = variants.attach(
        chunks, "fingerprint = shared_fingerprint AND content = variant_content"
    )
    chunk_expr = "struct(position, struct(fingerprint, coalesce(variant, 0) AS variant) AS identifier)"
    return summarize(
        resolved_chunks,
        "doc_key",
        "doc_id",
        recipe=f"sort_array(collect_list({chunk_expr})).identifier",
        text_sha256="max(text_sha256)",
    )


def _chunk_batch(chunk_bytes: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = text_bytes(pc.ascii_lower(batch["text"]))
    starts = np.concatenate(
        (offsets[:-1], boundaries := _find_chunk_boundaries(data, offsets, chunk_bytes))
    )
    row_indices = np.concatenate(
        (
            np.arange(batch.num_rows),
            np.searchsorted(offsets, boundaries, side="right") - 1,
        )
    )
    order = np.lexsort((starts, row_indices))
    starts = starts[order]
    row_indices = row_indices[order]

    max_chunk_bytes = 8 * chunk_bytes
    split_counts = np.maximum(
        -(-np.diff(starts, append=len(data)) // max_chunk_bytes), 1
    )
    starts = np.repeat(starts, split_counts) + max_chunk_bytes * ranges(
        np.zeros_like(split_counts), split_counts
    )
    row_indices = np.repeat(row_indices, split_counts)

    positions = starts - offsets[row_indices]
    digests = pa.array(
        [hashlib.sha256(text).hexdigest() for text in np.split(data, offsets[1:-1])]
    )
    return {
        "doc_key": batch["doc_key"].take(row_indices),
        "doc_id": batch["doc_id"].take(row_indices),
        "position": positions,
        "content": split_at_offsets(data, np.append(starts, len(data))),
        "text_sha256": digests.take(pa.array(row_indices, mask=positions > 0)),
    }


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the offsets within texts where the hash of the preceding window is below a threshold.

    Candidates too close to the previous candidate or to the start of their text are skipped.
    """
    if len(data) <= _WINDOW_BYTES:
        return np.empty(0, np.int64)
    uint64_view = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    rolling_hashes = (
        uint64_view[:-8] * GOLDEN_RATIO_64 + uint64_view[8:]
    ) * GOLDEN_RATIO_64
    candidates = (
        np.flatnonzero(rolling_hashes < (1 << 64) // chunk_bytes) + _WINDOW_BYTES
    )
    text_starts = offsets[np.searchsorted(offsets, candidates, side="right") - 1]
    has_full_window = candidates - text_starts >= _WINDOW_BYTES
    candidates = candidates[has_full_window]
    text_starts = text_starts[has_full_window]
    gaps = np.minimum(np.diff(candidates, prepend=0), candidates - text_starts)
    return candidates[gaps >= chunk_bytes // 8]
