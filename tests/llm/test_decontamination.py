import random

import duckdb
import pytest

from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from tillstream.llm.decontamination import (
    ContainmentSearch,
    detect_contamination,
    decontaminate,
)
from tillstream.llm.queries import get_reference_sql
from tillstream.operators import lookup


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string").selectExpr(
        "*", "0 doc_id", "1 words"
    )


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(
    "threshold, broadcast_bytes",
    [(0.8, lookup.BROADCAST_BYTES), (0.5, 0), (1.0, 1 << 20)],
)
def test_contamination_matches_brute_force_across_item_and_document_sizes(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [
        generate_words(seed, size)
        for seed, size in enumerate([5, 9, 14, 24, 54, 300, 2000])
    ]
    texts = []
    for seed in range(100, 180):
        excerpts = [
            item[: round(len(item) * rng.choice([0.3, 0.7, 0.82, 0.9, 1]))]
            for item in rng.sample(items, 2)
        ]
        texts.append(
            generate_words(seed, rng.choice([0, 10, 3000]))
            + excerpts[0]
            + generate_words(seed + 100, 5)
            + excerpts[1]
        )
    texts.append(generate_words(999, 200_000) + items[1] + items[5])

    expected = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        scores = [
            (len(doc_shingles & item_shingles) / len(item_shingles), item_id)
            for item_id, item_shingles in enumerate(map(shingles, items))
        ]
        matches = sorted(
            (-containment, item_id)
            for containment, item_id in scores
            if containment >= threshold
        )
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        expected.append((doc_id, bool(matches), len(matches), *best_match))
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        collect_sorted_rows(
            detect_contamination(
                docs, benchmark_df, ContainmentSearch(containment=threshold)
            )
        )
        == expected
    )


def test_handles_case_punctuation_short_items_and_edge_case_rows(spark):
    question = "Which made-up river flows through the Émerald valley?"
    benchmark_df = make_benchmark_df(
        spark,
        [
            (4, question),
            (3, question),
            (None, text(1, 12)),
            (5, None),
            (6, "?"),
            (7, "Yes."),
        ],
    )
    leaked_text = "So: WHICH made up\nriver flows, through the émerald valley"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "yes it does"),
        (2, None),
        (3, ""),
        (4, "?"),
        (5, "YES"),
        (None, text(1, 13)),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        detect_contamination(docs, benchmark_df).filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
    ) == [
        (1, 1, 7),
        (1, 2, 3),
        (1, 2, 3),
        (5, 1, 7),
        (None, 1, None),
    ]
    clean_df = decontaminate(docs, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[3:6]
    assert clean_df.columns == docs.columns and set(clean_df.collect()) <= set(
        docs.collect()
    )


def test_detects_items_shorter_than_a_shingle_inside_documents(spark):
    items = [generate_words(size, size) for size in (1, 2, 3, 4, 12)]
    contaminated = [
        generate_words(20, prefix_len) + item + generate_words(21, suffix_len)
        for prefix_len, suffix_len in [(0, 1), (3000, 0)]
        for item in items
    ]
    clean = [
        items[3][:3],
        items[3][::-1],
        [items[1][0], "and", items[1][1]],
        [items[0][0] + "s", *generate_words(22, 9)],
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, contaminated + clean)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    expected = [(n, True, 1, n % 5, 1.0) for n in range(10)] + [
        (n, False, 0, None, None) for n in range(10, 14)
    ]
    assert collect_sorted_rows(detect_contamination(docs, benchmark_df)) == expected
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "text").toArrow()
        ).register("benchmark", benchmark_df.toArrow())
        assert (
            sorted(
                connection.sql(get_reference_sql("benchmark_contamination")).fetchall()
            )
            == expected
        )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        make_documents_df(spark, [(1, text(1, 20))]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(1, False, 0, None, None)]
