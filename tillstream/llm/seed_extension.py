"""Executor-side steps of substring deduplication, applied to batches of whole documents.

Positions are zero-based word offsets within a document. See ``substring_dedup`` for the overall algorithm.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    GOLDEN_RATIO_64,
    Columns,
    Words,
    slice_by_size,
    ranges_to_mask,
    split_at_offsets,
    hash_ngrams,
    mix64,
    counts_to_offsets,
    ranges,
    find_true_runs,
)

_POSITION_BITS = 32
_MAX_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SeedExtension:
    """Finds duplicate passages of at least ``window_words`` words using anchors of ``anchor_words`` words."""

    window_words: int = 20
    anchor_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError("an anchor must have a word and fit into a window")

    @property
    def flank(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.window_words - self.anchor_words

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Return the hash and position of every anchor."""
        words = Words.of(batch["text"])
        ngram_hashes = hash_ngrams(words.hashes(), self.anchor_words)
        anchor_starts = self._winnow(ngram_hashes, words.gram_starts(self.window_words))
        anchor_starts = anchor_starts[np.diff(anchor_starts, prepend=-1) > 0]
        doc_idx, positions = words.locate(anchor_starts)
        return {
            "anchor": ngram_hashes[anchor_starts].view(np.int64),
            "doc_key": batch["doc_key"].take(doc_idx),
            "position": positions,
        }

    def passages(self, batch: pa.RecordBatch) -> Columns:
        """Extract the source passage for each entry in ``chains``, padding the seeds by ``flank`` words per side.

        ``places`` holds the passage's candidate start positions in the later document. ``first`` and
        ``last`` are the positions of the first and last seed relative to the passage.
        """
        words = Words.of(batch["text"])
        chains, doc_idx = _flatten(batch["chains"])
        word_starts = np.maximum(chains.field("first").to_numpy() - self.flank, 0)
        word_stops = np.minimum(
            chains.field("last").to_numpy() + self.window_words, words.counts()[doc_idx]
        )
        byte_starts = words.starts[words.bounds[doc_idx] + word_starts]
        byte_stops = words.stops[words.bounds[doc_idx] + word_stops - 1]
        shifts, chain_idx = _flatten(chains.field("shifts"))
        return {
            "doc_key": chains.field("doc_key"),
            "contested": chains.field("contested"),
            **{
                field: chains.field(field).to_numpy() - word_starts
                for field in ("first", "last")
            },
            "places": _group_into_lists(
                pa.array(shifts.to_numpy() + word_starts[chain_idx]),
                chain_idx,
                len(chains),
            ),
            "passage": [
                words.data[start:stop].tobytes()
                for start, stop in zip(byte_starts.tolist(), byte_stops.tolist())
            ],
        }

    def extend(self, batch: pa.RecordBatch) -> Columns:
        """Compare each document with its ``passages`` and return its maximal ``matches`` and ``open_windows``.

        A window is open (unresolved) if it matches no passage but its anchor falls within the seed range
        of a ``contested`` chain.
        """
        words = Words.of(batch["text"])
        passages, doc_idx = _flatten(batch["passages"])
        passage_words = Words.of(passages.field("passage"))
        candidate_positions, passage_idx = _flatten(passages.field("places"))
        doc_starts = words.bounds[doc_idx[passage_idx]]
        doc_stops = words.bounds[doc_idx[passage_idx] + 1]
        aligned_starts = doc_starts + candidate_positions.to_numpy()
        target_starts = np.maximum(aligned_starts, doc_starts)
        passage_starts = (
            passage_words.bounds[passage_idx] + target_starts - aligned_starts
        )
        lengths = (
            np.minimum(aligned_starts + passage_words.counts()[passage_idx], doc_stops)
            - target_starts
        )

        is_matched = np.zeros(len(words), bool)
        for chunk in slice_by_size(lengths, max(_MAX_WORDS_PER_BATCH, len(words))):
            starts, stops = self._equal_runs(
                words,
                passage_words,
                target_starts[chunk],
                passage_starts[chunk],
                lengths[chunk],
            )
            is_matched |= ranges_to_mask(
                starts, stops - self.window_words + 1, len(words)
            )

        is_contested = passages.field("contested").to_numpy(zero_copy_only=False)[
            passage_idx
        ]
        first_seeds, last_seeds = (
            (aligned_starts + passages.field(field).to_numpy()[passage_idx])[
                is_contested
            ]
            for field in ("first", "last")
        )
        window_starts = words.gram_starts(self.window_words)
        word_hashes = words.hashes()
        anchor_starts = self._winnow(
            hash_ngrams(word_hashes, self.anchor_words), window_starts
        )
        open_windows = window_starts[
            ranges_to_mask(first_seeds, last_seeds + 1, len(words))[anchor_starts]
            & ~is_matched[window_starts]
        ]

        run_starts, run_stops = find_true_runs(is_matched)
        return {
            "doc_key": batch["doc_key"],
            "matches": _build_spans(
                words, run_starts, run_stops - 1 + self.window_words
            ),
            "open_windows": self._fingerprints(words, word_hashes, open_windows),
        }

    def _winnow(
        self, ngram_hashes: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return the start of the minimum-hash n-gram in each window, choosing the leftmost on ties."""
        rolling_min = ngram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.flank + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return (rolling_min[window_starts] & ((1 << _POSITION_BITS) - 1)).astype(
            np.int64
        )

    def _equal_runs(
        self,
        words: Words,
        passage_words: Words,
        target_starts: np.ndarray,
        passage_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds in ``words`` of the maximal byte-identical runs that are at least one window long."""
        target_idx = ranges(target_starts, lengths)
        is_equal = pc.equal(
            words.spelled(target_idx),
            passage_words.spelled(ranges(passage_starts, lengths)),
        ).to_numpy(zero_copy_only=False)
        boundaries = counts_to_offsets(lengths)[1:]
        run_starts, run_stops = find_true_runs(np.insert(is_equal, boundaries, False))
        meets_min_length = run_stops - run_starts >= self.window_words
        match_starts = np.insert(target_idx, boundaries, 0)[
            run_starts[meets_min_length]
        ]
        return match_starts, match_starts + (run_stops - run_starts)[meets_min_length]

    def _fingerprints(
        self, words: Words, word_hashes: np.ndarray, window_starts: np.ndarray
    ) -> pa.ListArray:
        """Return the position and 128-bit hash of each given window, grouped by document."""
        high, low = np.zeros((2, len(window_starts)), np.uint64)
        for offset in range(self.window_words):
            word_hash = word_hashes[window_starts + offset]
            high = high * GOLDEN_RATIO_64 + word_hash
            low = mix64(low ^ word_hash)
        doc_idx, positions = words.locate(window_starts)
        fields = positions, high.view(np.int64), low.view(np.int64)
        return _group_into_lists(
            pa.StructArray.from_arrays(fields, ["position", "high", "low"]),
            doc_idx,
            len(words.counts()),
        )


def remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each document's word ``spans`` and remove them along with their trailing whitespace."""
    words = Words.of(batch["text"])
    spans, doc_idx = _flatten(batch["spans"])
    starts, stops = (
        words.bounds[doc_idx] + spans.field(field).to_numpy()
        for field in ("start", "stop")
    )
    # Pad each document with one unused slot so spans don't merge across document boundaries.
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    starts, stops = find_true_runs(
        ranges_to_mask(starts + doc_idx, stops + doc_idx, padded_bounds[-1])
    )
    doc_idx = np.searchsorted(padded_bounds, starts, side="right") - 1
    starts, stops = starts - doc_idx, stops - doc_idx

    text_ends = words.text_ends
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[doc_idx]
    )
    delete_idx = np.concatenate(
        (ranges(byte_starts, byte_stops - byte_starts), text_ends)
    )
    removed_bytes = np.bincount(
        doc_idx, byte_stops - byte_starts, batch.num_rows
    ).astype(np.int64)
    remaining_bytes = np.diff(text_ends, prepend=-1) - 1 - removed_bytes
    return {
        "doc_id": batch["doc_id"],
        "text": split_at_offsets(
            np.delete(words.data, delete_idx), counts_to_offsets(remaining_bytes)
        ),
        "n_words": words.counts(),
        "n_removed": np.bincount(doc_idx, stops - starts, batch.num_rows).astype(
            np.int64
        ),
        "removed": _build_spans(words, starts, stops),
    }


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the parent list index of each value."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _group_into_lists(
    values: pa.Array, parent_idx: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_idx``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32), values
    )


def _build_spans(words: Words, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
    doc_idx, positions = words.locate(starts)
    spans = pa.StructArray.from_arrays(
        (positions, positions + stops - starts), ["start", "stop"]
    )
    return _group_into_lists(spans, doc_idx, len(words.counts()))
