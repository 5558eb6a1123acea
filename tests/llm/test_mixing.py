import random

import pytest

from tests.llm.corpora import make_documents_df, collect_sorted_rows
from tillstream.frames import summarize
from tillstream.llm.mixing import Mixture, mix_sources, plan_source_mix


def corpus(spark, sizes_and_sources):
    rows = (
        (doc_id, "w " * size, source)
        for doc_id, (size, source) in enumerate(sizes_and_sources)
    )
    return make_documents_df(spark, rows, ", source string")


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_cap(spark):
    docs = corpus(spark, [(10, "B"), (150, "a"), (300, "z"), (40, "é"), (500, None)])
    targets = collect_sorted_rows(
        plan_source_mix(docs, Mixture((5, 2, 1), budget=1.5)),
        "doc_id",
        "source_size",
        "target",
    )
    assert [size for _, size, _ in targets] == [10, 150, 300, 40, 500]
    assert [target for *_, target in targets] == pytest.approx(
        [20, 300, 1100 / 3, 80, 2200 / 3]
    )


def test_named_weights_with_budget_exceeding_total_capacity(spark):
    docs = corpus(spark, [(10, "web"), (20, "spam"), (30, None)])
    plan_df = plan_source_mix(
        docs, Mixture({"web": 1, None: 0.5}, budget=50, max_copies=3)
    )
    assert collect_sorted_rows(plan_df, "doc_id", "target", "taken") == [
        (0, 30.0, 30),
        (1, 0.0, 0),
        (2, 90.0, 90),
    ]


def test_totals_are_within_half_a_document_of_target_without_size_bias(spark):
    rng = random.Random(1)
    docs = corpus(
        spark, [(rng.choice([1, 7, 40]), rng.choice("aaaabc")) for _ in range(9000)]
    )
    mixture = Mixture({"a": 1, "b": 1, "c": 0.5}, budget=0.6, fan_in=12)
    plan_df = plan_source_mix(docs, mixture)
    for source in summarize(
        plan_df, "source_size", "target", taken="sum(taken)"
    ).collect():
        assert abs(source.taken - source.target) <= 20.001
    size_stats_df = summarize(
        plan_df,
        "target / source_size AS due",
        "size",
        mean="avg(copies)",
        seen="collect_set(copies)",
    )
    for sampling_rate, _, mean_copies, copy_counts in size_stats_df.collect():
        assert mean_copies == pytest.approx(sampling_rate, abs=0.07) and sorted(
            copy_counts
        ) == [int(sampling_rate), int(sampling_rate) + 1]
    assert collect_sorted_rows(
        plan_source_mix(docs.repartition(5), mixture)
    ) == collect_sorted_rows(plan_df)


def test_pairwise_sampling_preserves_inclusion_probabilities(spark):
    """Exactly one of four equal-sized documents is sampled from each of many sources."""
    docs = corpus(spark, [(3, f"source {doc_id // 4}") for doc_id in range(8000)])
    plan_df = plan_source_mix(docs, Mixture([1], budget=0.25, fan_in=2))
    assert (
        summarize(plan_df, "doc_id DIV 4", taken="sum(copies)")
        .filter("taken != 1")
        .isEmpty()
    )
    inclusion_rates = [
        row.share
        for row in summarize(plan_df, "doc_id % 4", share="avg(copies)").collect()
    ]
    assert inclusion_rates == pytest.approx([0.25] * 4, abs=0.03)


def test_upsampling_edge_case_rows_preserves_all_columns(spark):
    long_text = "a b\x0b" * 300_000
    rows = [
        (1, "x y", None),
        (1, "x y", None),
        (None, long_text, "s"),
        (2, None, "s"),
        (3, " ", "blank"),
    ]
    docs = make_documents_df(spark, rows, ", source string")
    mixture = Mixture([1], budget=2)
    assert collect_sorted_rows(plan_source_mix(docs, mixture)) == [
        (1, 2, 4, 8.0, 4, 2),
        (1, 2, 4, 8.0, 4, 2),
        (2, 0, 300_000, 600_000.0, 0, 0),
        (3, 0, 0, 0.0, 0, 0),
        (None, 300_000, 300_000, 600_000.0, 600_000, 2),
    ]
    assert collect_sorted_rows(mix_sources(docs, mixture)) == collect_sorted_rows(
        docs.union(docs).filter("length(text) > 1")
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture([1, -1])
