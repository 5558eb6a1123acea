import random
import re

import pytest

from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from tillstream.llm.seed_extension import SeedExtension
from tillstream.llm.substring_dedup import remove_repeated_passages


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def assert_equals_brute_force(spark, texts, method=SeedExtension()):
    seen, expected = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - method.window_words + 1):
            window = " ".join(words[start : start + method.window_words])
            if window in seen:
                removed_positions.update(range(start, start + method.window_words))
            seen.add(window)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                remaining_words,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    actual = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)), method)
    )
    assert expected == [
        (
            doc_id,
            words_of(remaining_text),
            n_words,
            n_removed,
            [pos for span in spans for pos in range(*span)],
        )
        for doc_id, remaining_text, n_words, n_removed, spans in actual
    ]


@pytest.mark.parametrize(
    "window_words, anchor_words, vocabulary",
    [(12, 3, "ab"), (6, 2, "abcd"), (4, 4, "abcdefg")],
)
def test_random_texts_with_many_anchor_collisions(
    spark, window_words, anchor_words, vocabulary
):
    rng = random.Random(window_words)
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) for _ in range(60)]
    assert_equals_brute_force(spark, texts, SeedExtension(window_words, anchor_words))


def test_finds_duplicate_passage_when_its_anchors_first_occur_elsewhere(spark):
    passage = generate_words(1, 20)
    partial_matches = [
        " ".join(generate_words(2, 15) + passage[:19]),
        " ".join(passage[1:] + generate_words(3, 15)),
    ]
    assert_equals_brute_force(
        spark,
        [*partial_matches, " ".join(passage), "\t".join(passage), None, "", " \n "],
    )


def test_handles_high_frequency_passage_and_very_long_repetitive_texts(spark):
    passage, long_text = text(1, 55), text(2, 100_000)
    texts = [
        f"{text(seed, seed % 30)} {passage} {text(seed + 1000, 7)}"
        for seed in range(10, 410)
    ]
    assert_equals_brute_force(
        spark,
        [
            *texts,
            long_text,
            f"new {long_text} end",
            "la " * 50_000,
            "la " * 50_000,
            "a b c " * 40,
        ],
    )


def test_preserves_remaining_whitespace_and_reports_maximal_spans(spark):
    passage = text(1, 70)
    docs = make_documents_df(
        spark,
        [
            (1, passage),
            (2, f" Before it:\n{passage}\n\nafter\tit. "),
            (3, f"x\n{passage}\n"),
        ],
    )
    assert collect_sorted_rows(remove_repeated_passages(docs))[1:] == [
        (2, " Before it:\nafter\tit. ", 73, 70, [(1, 71)]),
        (3, "x\n", 71, 70, [(1, 71)]),
    ]


def test_duplicate_rows_and_null_ids_count_as_later_occurrences(spark):
    docs = make_documents_df(
        spark,
        [(None, text(1, 25)), (7, text(1, 25)), (7, text(1, 25)), (7, text(2, 30))],
    )
    actual = collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "n_words", "n_removed"
    )
    assert actual == [(7, 25, 0), (7, 25, 25), (7, 30, 0), (None, 25, 25)]
