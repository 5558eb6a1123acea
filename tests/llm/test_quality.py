import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    text,
    collect_sorted_rows,
)
from tillstream.llm.linear_svm import Example, fit_hinge, fit_sigmoid, sigmoid
from tillstream.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    join_quality_labels,
    score_quality,
)
from tillstream.operators import lookup


def generate_low_quality_text(seed: int, count: int = 30) -> str:
    """Generate synthetic low-quality text with either all-caps or repeated words."""
    return " ".join(
        word.upper() + "!!" if seed % 2 else f"{word} {word} {word}"
        for word in generate_words(seed, count)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").selectExpr(
        "*", "'own' AS text"
    )


TRAINING_DOCS = [
    (seed, text(seed, 60) if seed % 3 else generate_low_quality_text(seed))
    for seed in range(120)
]
TRAINING_LABELS = [(seed, int(seed % 3 > 0)) for seed in range(120)]


@pytest.fixture(scope="module")
def lessons(spark):
    return join_quality_labels(
        make_documents_df(spark, TRAINING_DOCS), make_labels_df(spark, TRAINING_LABELS)
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_quality_model(lessons, max_examples=90)


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.standard_normal((60, 3))
    labels = np.where(features @ [2, -1, 0] + 0.5 + rng.standard_normal(60) > 0, 1, -1)
    examples = [
        Example(np.arange(3), row, label)
        for row, label in zip(features, labels.tolist())
    ]
    fitted_params = np.append(
        *fit_hinge(examples, 3, cost=0.5, max_epochs=3000, tolerance=1e-6)
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 0.5
            * np.maximum(1 - labels * (features @ params[:3] + params[3]), 0).sum()
        )

    assert (
        objective(fitted_params)
        <= min(
            objective(fitted_params + noise) for noise in rng.normal(0, 0.02, (2000, 4))
        )
        + 1e-4
    )


def test_calibration_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(2)
    margins = rng.standard_normal(20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_detects_low_quality_in_unseen_words_and_at_end_of_very_long_texts(
    spark, model
):
    long_text = text(500, 200_000)
    texts = [
        text(501, 40),
        long_text,
        generate_low_quality_text(502),
        generate_low_quality_text(503),
        f"{long_text} {generate_low_quality_text(505, 200_000)}",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_quality(make_documents_df(spark, enumerate(texts)), model)
        )
    ]
    assert min(scores[:2]) > 0.5 and max(scores[2:4]) < 0.2
    assert scores[4] < scores[1]


def test_scores_and_filters_edge_case_rows_and_preserves_columns(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, text(600, 50)),
            (4, text(600, 50)),
            (None, generate_low_quality_text(601)),
        ],
    )
    scores = [score for _, score in collect_sorted_rows(score_quality(docs, model))]
    assert 0 < scores[0] == scores[1] == scores[2] < scores[3] == scores[4] < 1
    assert collect_sorted_rows(
        drop_low_quality(docs, model, scores[3])
    ) == collect_sorted_rows(docs.filter("doc_id = 4"))


def test_ratios_use_all_rows_and_weights_are_independent_of_partitioning(
    lessons, model
):
    assert np.array_equal(
        fit_quality_model(lessons, max_example_bytes=5000).ratios, model.ratios
    )
    assert np.array_equal(
        fit_quality_model(lessons.repartition(5), max_examples=90).weights,
        model.weights,
    )


@pytest.mark.parametrize(
    "rows, score",
    [([], 0.5), ([(1, 1), (1, 1), (2, None), (None, 0), (2, 7), (9, 0)], 2 / 3)],
)
def test_scores_are_constant_when_a_label_class_is_missing(spark, rows, score):
    docs = make_documents_df(spark, [(1, "some words"), (2, None), (None, "more")])
    model = fit_quality_model(join_quality_labels(docs, make_labels_df(spark, rows)))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 3
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_training_reads_each_text_once_regardless_of_label_table_size(
    spark, monkeypatch, model, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda content: read_count.add(1) or content)
    docs = make_documents_df(spark, TRAINING_DOCS).withColumn(
        "text", count_reads_udf("text")
    )
    trained_model = fit_quality_model(
        join_quality_labels(docs, make_labels_df(spark, TRAINING_LABELS)),
        max_examples=90,
    )
    assert np.array_equal(trained_model.weights, model.weights)
    assert read_count.value == len(TRAINING_DOCS)
