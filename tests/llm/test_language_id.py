import random

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, collect_sorted_rows
from tillstream.llm.gru import PADDING, Network
from tillstream.llm.language_id import fit_language_model, identify_languages

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "bcd", "cdé", "déa"], "down": ["cba", "dcb", "édc", "aéd"]}


def generate_text(language: str, num_syllables: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_syllables))


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (seed, generate_text(language, 60, seed), language)
        for seed in range(1, 20)
        for language in SYLLABLES
    ]
    return make_documents_df(
        spark,
        [*rows, (1, None, "up"), (2, "", "unheard"), (None, "abc", None)],
        ", lang string",
    )


@pytest.fixture(scope="module")
def model(lessons):
    return fit_language_model(lessons, max_windows=100, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(weights.astype(float) for weights in Network.random(3, 3, rng)))
    symbols = np.array([[1, 2], [0, 2], [2, 1], [1, PADDING], [0, PADDING]])
    labels = np.array([2, 0])

    def compute_loss() -> float:
        return -np.log(network.probabilities(symbols)[:, labels, [0, 1]])[
            symbols != PADDING
        ].mean()

    for weights, gradient in zip(network, network.gradients(symbols, labels)):
        for _ in range(5):
            perturbation = 1e-7 * rng.standard_normal(weights.shape)
            baseline_loss = compute_loss()
            weights += perturbation
            assert compute_loss() - baseline_loss == pytest.approx(
                (gradient * perturbation).sum(), rel=1e-3, abs=0
            )
            weights -= perturbation


def test_network_ignores_padding_and_is_bidirectional():
    network = Network.random(4, 2, np.random.default_rng(2))
    baseline_probs = network.probabilities(np.array([[5], [6], [7]]))
    assert np.allclose(
        network.probabilities(np.array([[5], [6], [7], [PADDING], [PADDING]]))[:3],
        baseline_probs,
    )
    assert not np.allclose(
        network.probabilities(np.array([[9], [6], [7]]))[1], baseline_probs[1]
    )
    assert not np.allclose(
        network.probabilities(np.array([[5], [6], [9]]))[1], baseline_probs[1]
    )


def test_identifies_language_from_byte_sequence_regardless_of_case(spark, model):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text("up", 9)),
            (1, generate_text("up", 9)),
            (None, generate_text("down", 9).upper()),
        ],
    )
    predictions = collect_sorted_rows(identify_languages(docs, model))
    assert model.languages == ("down", "up")
    assert [row[:2] for row in predictions] == [(1, "up"), (1, "up"), (None, "down")]
    assert all(0.9 < score <= 1 for _, _, score, _ in predictions)


def test_scores_very_long_text_without_truncation(spark, model):
    parts = generate_text("up", 100_000), generate_text("down", 200_000)
    combined_row = identify_languages(
        make_documents_df(spark, [(1, " ".join(parts))]), model
    ).first()
    assert combined_row.lang_pred == "down"
    up_row, down_row = (
        identify_languages(make_documents_df(spark, enumerate(parts)), model)
        .sort("doc_id")
        .collect()
    )
    assert combined_row.score == pytest.approx(
        (1 - up_row.score + 2 * down_row.score) / 3, abs=0.002
    )
    assert combined_row.byte_share == pytest.approx(
        (1 - up_row.byte_share + 2 * down_row.byte_share) / 3, abs=0.002
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents_df(spark, enumerate([None, "", " 12 ?! ½ 🙂", "語"]))
    *undetermined_rows, unseen_script_row = collect_sorted_rows(
        identify_languages(docs, model)
    )
    assert undetermined_rows == [(doc_id, "und", 0.0, 0.0) for doc_id in range(3)]
    assert unseen_script_row[1] in model.languages


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [(1, "words", None)], ", lang string")
    assert collect_sorted_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "und", 0.0, 0.0)
    ]


def test_model_is_independent_of_partitioning(lessons, model):
    retrained_model = fit_language_model(
        lessons.repartition(5), max_windows=100, steps=60
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))
