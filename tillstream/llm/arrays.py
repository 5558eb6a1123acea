"""Executor-side array utilities for size-bounded batching, tokenization and word hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

# Lookup tables, indexed by byte value, that mark word bytes.
NOT_SPACE = ~np.isin(np.arange(256), list(whitespace.encode()))
NOT_SPACE_OR_PUNCTUATION = NOT_SPACE & ~np.isin(
    np.arange(256), list(punctuation.encode())
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

Columns = dict[str, object]


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches holding about ``batch_bytes`` of text each.

    ``func`` must return the columns of ``schema``. Task memory depends on ``batch_bytes`` and the
    longest text rather than on the partition size.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch, batch_bytes):
                yield pa.RecordBatch.from_pydict(func(sub_batch), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    text_col: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF in size-bounded batches. Nulls are passed as empty strings."""

    def process_batch(batch: pa.Array) -> pa.Array:
        slices = slice_by_size(byte_lengths(batch) + 1, BATCH_BYTES)
        return pa.concat_arrays([func(batch[row_slice]) for row_slice in slices])

    return F.arrow_udf(process_batch, return_type)(
        F.coalesce(text_col.cast("string"), F.lit(""))
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since worker processes are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batch_by_bytes(
    batch: pa.RecordBatch, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into sub-batches with about ``batch_bytes`` of string data each."""
    row_sizes = np.ones(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += byte_lengths(column)
    return (batch[row_slice] for row_slice in slice_by_size(row_sizes, batch_bytes))


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices covering all items, each smaller than ``limit`` excluding its last item."""
    starts = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into an n-gram hash."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words. Text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.

    ``data`` holds the concatenated text bytes, with a space after each text at the ``text_ends`` offsets.
    """

    data: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenize ``texts`` into maximal runs of word bytes. ``texts`` must not contain nulls."""
        data, offsets = text_bytes(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        starts, stops = find_true_runs(is_word_byte.take(data))
        offsets = offsets + np.arange(len(offsets))
        return cls(
            data, offsets[1:] - 1, starts, stops, np.searchsorted(starts, offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def split_at(self, offsets: np.ndarray) -> "Words":
        """Return the words split at byte ``offsets``, which must be ascending and fall inside words."""
        word_indices = np.searchsorted(self.starts, offsets) - 1
        starts = np.insert(self.starts, word_indices + 1, offsets)
        stops = np.insert(self.stops, word_indices, offsets)
        return Words(
            self.data,
            self.text_ends,
            starts,
            stops,
            self.bounds + np.searchsorted(word_indices, self.bounds),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index of each given word and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, side="right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def gram_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each n-gram of ``width`` words that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``word_indices``."""
        offsets = np.append(np.column_stack((self.starts, self.stops)), len(self.data))
        return split_at_offsets(self.data, offsets).take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its length and all its bytes in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            lengths = (stops - starts).astype(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)))
                + lengths * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.stops)
        long_words = np.flatnonzero(self.stops - self.starts > 8)
        extra_blocks = (self.stops[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        starts = self.starts[word_indices] + 8 * ranges(
            np.ones_like(extra_blocks), extra_blocks
        )
        np.add.at(hashes, word_indices, hash_blocks(starts, self.stops[word_indices]))
        return hashes
