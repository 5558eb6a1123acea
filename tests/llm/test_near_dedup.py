import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from tests.llm.test_arrays import levenshtein
from tillstream.llm import near_dedup
from tillstream.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillstream.llm.order_minhash import OrderMinHash


def brute_force_near_dedup(texts: list[list[str]]) -> list[tuple]:
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * levenshtein(texts[a], texts[b]) <= max(len(texts[a]), len(texts[b])):
            merged_ids = cluster_ids[a], cluster_ids[b]
            cluster_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in cluster_ids
            ]
    return [
        (doc_id, label, cluster_ids.count(label), doc_id == label)
        for doc_id, label in enumerate(cluster_ids)
    ]


def run_near_dedup(
    spark, texts: list[list[str]], method: OrderMinHash = OrderMinHash()
) -> list[tuple]:
    return collect_sorted_rows(
        find_near_duplicates(
            make_documents_df(spark, enumerate(map(" ".join, texts))), method
        )
    )


def signature_match_rate(left: list[str], right: list[str]) -> float:
    batch = pa.record_batch(
        {"doc_key": [0, 1], "doc_id": [0, 1], "text": [" ".join(left), " ".join(right)]}
    )
    left_sketch, right_sketch = OrderMinHash(signatures=500).sketch_batch(batch)[
        "sketch"
    ]
    return (left_sketch == right_sketch).mean()


def test_sketches_capture_order_and_repetition_but_are_not_dominated_by_repeated_phrase():
    parts = [generate_words(seed, 200) for seed in range(4)]
    document = sum(parts, [])
    repeated_phrase = ["buy", "now"] * 2000
    assert signature_match_rate(document, document[:-10]) > 0.9
    assert signature_match_rate(document, sum(parts[::-1], [])) < 0.05
    assert signature_match_rate(document, document * 3) < 0.2
    assert (
        signature_match_rate(parts[0] + repeated_phrase, parts[1] + repeated_phrase)
        == 0
    )


def test_clusters_match_brute_force_pairwise_alignment(spark):
    base = generate_words(1, 100)
    other = generate_words(2, 100)
    at_threshold = base[:80] + generate_words(3, 20)
    over_threshold = generate_words(4, 21) + base[21:]
    chain = [other[shift:] + generate_words(5, 24)[:shift] for shift in (0, 8, 16, 24)]
    texts = [
        at_threshold,
        over_threshold,
        base,
        base[50:] + base[:50],
        base[:40] + base[43:],
        *chain,
        generate_words(6, 100),
    ]
    actual = run_near_dedup(spark, texts)
    assert actual == brute_force_near_dedup(texts)
    assert [cluster_id for _, cluster_id, *_ in actual] == [
        0,
        1,
        0,
        3,
        0,
        5,
        5,
        5,
        5,
        9,
    ]


@pytest.mark.parametrize("crowd_strays", [near_dedup.CROWD_STRAYS, 1])
def test_finds_all_matches_when_pivot_is_dissimilar(spark, monkeypatch, crowd_strays):
    """With one-word shingles and a two-word vocabulary, all these texts hash to the same buckets."""
    monkeypatch.setattr(near_dedup, "CROWD_STRAYS", crowd_strays)
    rng = random.Random(1)
    texts = [rng.sample(["a", "b"] * 40, 80) for _ in range(15)]
    texts += [words[1:] + words[:1] for words in texts]
    high_collision_method = OrderMinHash(shingle_words=1, samples=1, signatures=4)
    actual = run_near_dedup(spark, texts, high_collision_method)
    assert actual == brute_force_near_dedup(texts)
    assert sum(is_canonical for *_, is_canonical in actual) > 10


def test_many_variants_form_one_cluster_and_shared_boilerplate_is_not_a_match(spark):
    base = generate_words(1, 150)
    boilerplate = generate_words(2, 40)
    variants = [base[: n % 150] + [f"edit{n}"] + base[n % 150 :] for n in range(400)]
    unrelated_texts = [boilerplate + generate_words(100 + n, 30) for n in range(200)]
    cluster_ids = [
        cluster_id
        for _, cluster_id, *_ in run_near_dedup(
            spark, variants + unrelated_texts + [base] * 300
        )
    ]
    assert cluster_ids == [0] * 400 + list(range(400, 600)) + [0] * 300


def test_finds_near_duplicates_in_hot_boilerplate_buckets_with_few_alignments(
    spark, monkeypatch
):
    original_verify = near_dedup._verified
    alignment_counts = []

    def count_and_verify(candidates, *args):
        alignment_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    boilerplate_texts = [
        generate_words(1, 70) + generate_words(100 + n, 30) for n in range(3000)
    ]
    near_duplicates = [words[:-1] for words in boilerplate_texts[:100]]
    assert [
        cluster_id
        for _, cluster_id, *_ in run_near_dedup(
            spark, boilerplate_texts + near_duplicates
        )
    ] == [*range(3000), *range(100)]
    assert sum(alignment_counts) < 10 * len(boilerplate_texts)


def test_hot_buckets_do_not_change_clusters_of_copies_with_scattered_edits(spark):
    """The synthetic edits change every non-boilerplate shingle, so the copies collide only in hot buckets."""
    method = OrderMinHash()

    def is_candidate_pair(pair: tuple[list[str], list[str]]) -> bool:
        batch = pa.record_batch(
            {"doc_key": [0, 1], "doc_id": [0, 1], "text": list(map(" ".join, pair))}
        )
        left_sketch, right_sketch = method.sketch_batch(batch)["sketch"]
        return (left_sketch == right_sketch).sum() >= method.min_agreement

    def apply_edits(words: list[str], positions: list[int]) -> list[str]:
        return [word + "0" * (pos in positions) for pos, word in enumerate(words)]

    sparse_edits = [*range(70, 100, 5)]
    threshold_edits = [pos for pos in range(70, 100) if pos % 3]
    boilerplate_texts = [
        generate_words(1, 70) + generate_words(100 + n, 30) for n in range(3000)
    ]
    originals = [
        generate_words(1, 70)
        + (generate_words(5000 + n, 30) if n % 2 else generate_words(5000 + n, 3) * 10)
        for n in range(24)
    ]
    copies = map(
        apply_edits,
        originals,
        [sparse_edits, threshold_edits, [*threshold_edits, 99]] * 8,
    )
    texts = [
        words
        for pair in filter(is_candidate_pair, zip(originals, copies))
        for words in pair
    ]
    baseline = run_near_dedup(spark, texts)
    assert (
        baseline == brute_force_near_dedup(texts)
        and 10 < sum(not is_canonical for *_, is_canonical in baseline) < len(texts) / 2
    )
    singletons = [
        (doc_id, doc_id, 1, True)
        for doc_id in range(len(texts), len(texts) + len(boilerplate_texts))
    ]
    assert run_near_dedup(spark, texts + boilerplate_texts) == baseline + singletons


def test_very_long_texts_are_compared_without_truncation(spark):
    long_text = generate_words(1, 150_000)
    edited = [word + "x" * (pos % 400 == 0) for pos, word in enumerate(long_text)]
    prefix = long_text[:100_000]
    assert [row[1] for row in run_near_dedup(spark, [long_text, edited, prefix])] == [
        0,
        0,
        2,
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    content = text(1, 60)
    rows = [
        (5, content),
        (5, content),
        (None, content.upper() + "!"),
        (1, None),
        (2, ""),
        (3, "!!!"),
        (4, "???"),
    ]
    docs = make_documents_df(
        spark,
        [*rows, (6, "Two words"), (7, "two, words"), (8, "words two"), (None, "alone")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        1,
        3,
        4,
        5,
        6,
        8,
        None,
    ]
    assert deduplicated_df.columns == docs.columns and set(
        deduplicated_df.collect()
    ) <= set(docs.collect())
