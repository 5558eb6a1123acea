"""Order MinHash text sketches and edit similarity verification.

See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019). Each
shingle is tagged with its occurrence index in the text. A *signature* combines the few tagged shingles
with the lowest hash values, in the order in which they appear in the text.

Words are lower-cased and split on ASCII whitespace or punctuation. A text with fewer words than the
shingle size is treated as a single shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.alignment import DISTANCE_EXCEEDED, banded_distances
from tillstream.llm.arrays import (
    GOLDEN_RATIO_64,
    NOT_SPACE_OR_PUNCTUATION,
    Columns,
    Words,
    hash_ngrams,
    mix64,
)

# Prevents floating-point rounding from rejecting a pair that is exactly at the similarity threshold.
ROUNDING_TOLERANCE = 1e-6

_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_MAX_RANKS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and batch functions for sketching texts and verifying near duplicates.

    Texts that match on at least ``min_agreement`` of their ``signatures`` are always compared. They are near
    duplicates if 1 - (word-level edit distance) / (word count of the longer text) is at least ``similarity``.

    A signature matches with a probability of about J ** ``samples``, where J is the Jaccard similarity of
    the shingles. With the defaults, the false negative rate is 1 in 10^8 at J = 0.8 and 1 in 25 at J = 0.6.
    Edits every few words leave almost no shingles intact, so such pairs rarely become candidates.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    samples: int = 4
    signatures: int = 48
    min_agreement: int = 3

    def sketch_batch(self, batch: pa.RecordBatch) -> Columns:
        """Compute each text's word digest, word count and sketch. Texts without words get an empty sketch."""
        words = _words(batch["text"])
        multipliers = (
            mix64(np.arange(1, self.signatures + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
            | 1
        )
        digests, sketches = [], []
        for text, (hashes, shingles) in zip(batch["text"], self._hashed(words)):
            if len(hashes):
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                sketches.append(self._sketch(shingles, multipliers).view(np.int64))
            else:
                digests.append(xxhash.xxh3_128_digest(text.as_py(), seed=1))
                sketches.append(np.empty(0, np.int64))
        id_columns = {name: batch[name] for name in ("doc_key", "doc_id")}
        return {
            **id_columns,
            "digest": digests,
            "n_words": words.counts(),
            "sketch": sketches,
        }

    def word_batch(self, batch: pa.RecordBatch) -> Columns:
        """Explode each text into one row per ``word``, hashed with its occurrence index, keeping the other columns."""
        words = _words(batch["text"])
        tagged_hashes = [
            mix64(word_hashes + _count_prior_occurrences(word_hashes) * GOLDEN_RATIO_64)
            for word_hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        text_indices = np.repeat(np.arange(batch.num_rows), words.counts())
        passthrough_columns = {
            name: batch[name].take(text_indices)
            for name in batch.schema.names
            if name != "text"
        }
        return {
            **passthrough_columns,
            "word": np.concatenate(tagged_hashes).view(np.int64),
        }

    def verify_batch(self, batch: pa.RecordBatch) -> Columns:
        """Return the pairs (``a``, ``b``) whose texts ``a_text`` and ``b_text`` are near duplicates."""
        words = _words(pa.concat_arrays([batch["a_text"], batch["b_text"]]))
        left_spans, right_spans = np.split(
            np.column_stack((words.bounds[:-1], words.counts())), 2
        )
        max_distances = (
            (1 - self.similarity) * np.maximum(left_spans[:, 1], right_spans[:, 1])
            + ROUNDING_TOLERANCE
        ).astype(np.int64)
        is_match = (
            banded_distances(words.hashes(), left_spans, right_spans, max_distances)
            != DISTANCE_EXCEEDED
        )
        return {side: batch[side].filter(is_match) for side in "ab"}

    def _hashed(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word hashes and shingle hashes of each text."""
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            word_hashes = hashes[start:stop]
            num_shingles = stop - start - self.shingle_words + 1
            yield word_hashes, (
                shingles[start : start + num_shingles]
                if num_shingles > 0
                else hash_ngrams(word_hashes, max(len(word_hashes), 1))
            )

    def _sketch(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        occurrences = _count_prior_occurrences(shingles)
        tagged_hashes = mix64(shingles + occurrences * GOLDEN_RATIO_64)
        repeat_positions = np.flatnonzero(occurrences)

        block_size = max(_MAX_RANKS_PER_BATCH // len(shingles), 1)
        blocks = (
            multipliers[start : start + block_size, None]
            for start in range(0, len(multipliers), block_size)
        )
        positions = np.concatenate(
            [self._lowest(block * tagged_hashes, repeat_positions) for block in blocks]
        )
        signatures = multipliers
        for sampled_shingles in shingles[np.sort(positions, axis=1)].T:
            signatures = signatures * GOLDEN_RATIO_64 + sampled_shingles
        return signatures

    def _lowest(self, ranks: np.ndarray, repeat_positions: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest ranks in each row.

        The second half of the samples is restricted to first occurrences. Otherwise a phrase that two
        unrelated texts repeat hundreds of times would dominate their signatures.
        """
        positions = np.empty((len(ranks), self.samples), np.int64)
        for sample_index in range(self.samples):
            if sample_index == (self.samples + 1) // 2:
                ranks[:, repeat_positions] = _SELECTED_SENTINEL
            positions[:, sample_index] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), positions[:, sample_index]] = (
                _SELECTED_SENTINEL
            )
        return positions


def _count_prior_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of the hash at each position."""
    order = np.argsort(hashes, kind="stable")
    occurrences = np.empty(len(hashes), np.uint64)
    occurrences[order] = np.arange(len(order)) - np.searchsorted(
        hashes[order], hashes[order]
    )
    return occurrences


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), NOT_SPACE_OR_PUNCTUATION)
