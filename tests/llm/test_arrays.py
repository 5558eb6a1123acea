import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstream.llm.alignment import DISTANCE_EXCEEDED, banded_distances
from tillstream.llm.arrays import Words, slice_by_size

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
sequences = st.lists(st.integers(0, 2), max_size=25)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


@hypothesis_settings
@given(
    st.lists(st.text("ab\0é\u00a0 \t\n\x0b\x1c", max_size=40), min_size=2, max_size=6)
)
def test_words_match_regex_tokenization_and_hash_without_collisions(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.encode()) for text in texts[1:]]
    tokens = words.spelled(np.arange(len(words))).to_pylist()
    assert tokens == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(hashes, tokens)))


def test_slice_by_size_covers_all_items_and_splits_at_limit():
    assert slice_by_size(np.array([4, 4, 4, 100, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert slice_by_size(np.array([], int), 10) == []


@hypothesis_settings
@given(
    st.lists(
        st.tuples(sequences, sequences, st.integers(0, 12)), min_size=1, max_size=5
    )
)
def test_banded_distances_match_levenshtein_up_to_limit(pairs):
    lengths = np.array(
        [len(sequence) for left, right, _ in pairs for sequence in (left, right)]
    )
    spans = np.column_stack((np.cumsum(lengths) - lengths, lengths))
    values = np.array(
        [value for left, right, _ in pairs for value in left + right], np.int64
    )
    actual = banded_distances(
        values, spans[::2], spans[1::2], np.array([limit for *_, limit in pairs])
    )
    distances = [(levenshtein(left, right), limit) for left, right, limit in pairs]
    assert actual.tolist() == [
        distance if distance <= limit else DISTANCE_EXCEEDED
        for distance, limit in distances
    ]
