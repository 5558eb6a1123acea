"""A text quality classifier: a support vector machine over naive Bayes log-count ratios (NBSVM).

See Wang and Manning, "Baselines and bigrams" (2012). Each text is represented by binary hashed n-gram
features, scaled by their log-count ratio between high- and low-quality texts. The n-grams are built from
words and from *word shapes* (case, trailing punctuation, length, and repetition), which lets the model
generalise low-quality patterns to unseen words.

Spark counts the n-grams of all labelled rows. The hinge-loss model is fitted on a bounded sample of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project
from tillstream.llm.arrays import (
    BATCH_BYTES,
    GOLDEN_RATIO_64,
    Words,
    split_batch_by_bytes,
    hash_ngrams,
    map_texts,
    mix64,
)
from tillstream.llm.documents import TEXT_EXPR
from tillstream.llm.linear_svm import Example, fit_hinge, fit_sigmoid, sigmoid
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.operators.skew import salted_join
from tillstream.storage import ScratchScope, materialize

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZES = (1, 2)
SHAPE_NGRAM_SIZES = (1, 2, 3)
CALIBRATION_FOLDS = 3

# Lowercase letters, uppercase letters, digits and non-ASCII bytes each share a shape; other bytes map to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_SHAPES[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The weights and bias are calibrated to produce log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def join_quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to ``labels`` (``doc_id``, ``quality``), returning ``text`` and ``label``.

    Null ids and labels other than 0 or 1 are ignored, and labels are deduplicated. If their estimated size
    allows, the labels are broadcast to avoid shuffling the text. Otherwise a salted shuffle join is used.
    """
    valid_labels = project(
        labels.filter("quality IN (0, 1)"), "doc_id", label="CAST(quality AS INT)"
    ).distinct()
    texts = project(docs, "doc_id", text=TEXT_EXPR)
    if Lookup(
        valid_labels, estimate_size_bytes(valid_labels, "CAST(doc_id AS STRING)")
    ).fits_broadcast:
        return texts.join(F.broadcast(valid_labels), "doc_id").drop("doc_id")
    return salted_join(texts, valid_labels, ["doc_id"]).drop("doc_id")


def fit_quality_model(
    labelled_df: DataFrame,
    max_examples: int = 5_000,
    max_example_bytes: int = 24 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the output of ``join_quality_labels``.

    The input is materialized to avoid rescanning the corpus. The ratios are computed from all rows. The
    weights are fitted on a sample of at most ``max_examples`` untruncated texts and ``max_example_bytes`` in
    total, and are calibrated on it by cross-validation. Unless the sample contains both labels, the model
    always predicts the smoothed fraction of positive examples, which is 0.5 for an empty sample.
    """
    with ScratchScope():
        labelled_df = materialize(labelled_df)
        counts = _count_features(labelled_df)
        examples = _build_examples(
            _sample_training_rows(labelled_df, max_examples, max_example_bytes), counts
        )
    ratios = _log_count_ratios(counts)
    is_positive = np.array([example.sign > 0 for example in examples], bool)
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            ratios,
            np.zeros_like(ratios),
            np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)),
        )

    margins = np.empty(len(examples))
    for fold in range(CALIBRATION_FOLDS):
        train_examples = [
            example
            for row, example in enumerate(examples)
            if row % CALIBRATION_FOLDS != fold
        ]
        weights, bias = fit_hinge(train_examples, FEATURES, cost)
        held_out = slice(fold, None, CALIBRATION_FOLDS)
        margins[held_out] = [
            weights[features] @ values + bias
            for features, values, _ in examples[held_out]
        ]
    slope, intercept = fit_sigmoid(margins, is_positive)
    weights, bias = fit_hinge(examples, FEATURES, cost)
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is high quality.

    Null, empty and blank texts have no n-grams and all get the same score. Scores depend only on ``text``,
    so null or duplicate ids and other columns have no effect. Empty input returns no rows.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows, with all their columns, whose ``score_quality`` score is at least ``min_score``."""
    return docs.filter(_score_column(model) >= min_score)


def _score_column(model: QualityModel) -> Column:
    return map_texts(F.col("text"), partial(_predict_probabilities, model), "double")


def _predict_probabilities(model: QualityModel, texts: pa.Array) -> pa.Array:
    text_indices, features = _extract_binary_features(texts)
    values = _normalise_features(text_indices, model.ratios[features])
    return pa.array(
        sigmoid(
            np.bincount(text_indices, values * model.weights[features], len(texts))
            + model.bias
        )
    )


def _count_features(labelled_df: DataFrame) -> np.ndarray:
    """Return document frequencies, indexed by (label, feature)."""
    partial_counts = labelled_df.mapInArrow(
        _count_partition_features, "cell int, texts bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(2 * FEATURES)
    counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return counts.reshape(2, FEATURES)


def _count_partition_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * FEATURES, np.int64)
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, BATCH_BYTES):
            text_indices, features = _extract_binary_features(chunk["text"])
            np.add.at(
                counts, chunk["label"].to_numpy()[text_indices] * FEATURES + features, 1
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices.astype(np.int32), "texts": counts[nonzero_indices]}
    )


def _log_count_ratios(counts: np.ndarray, without: int | None = None) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in positive versus negative texts.

    ``without`` subtracts one from each count for that label (leave-one-out), so a training text's label doesn't
    leak into its own features. Smoothing is proportional to class size, which gives unseen features a ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    leave_out_mask = np.array([[without == 0], [without == 1]])
    negative_log_freq, positive_log_freq = np.log(
        np.maximum(counts - leave_out_mask, 0) / totals + 2 / totals.sum()
    )
    return (positive_log_freq - negative_log_freq).astype(np.float32)


def _sample_training_rows(
    labelled_df: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Collect the distinct rows with the lowest hashes, up to both limits. Only the sampled texts are shuffled."""
    hashed_df = project(
        labelled_df.filter(f"octet_length(text) <= {max_bytes}"),
        "*",
        luck="xxhash64(text, label)",
    )
    candidates = (
        project(hashed_df, "luck", size="octet_length(text)")
        .distinct()
        .orderBy("luck")
        .limit(max_examples)
        .toArrow()
    )
    selected_hashes = candidates["luck"].filter(
        np.cumsum(candidates["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    cutoff = selected_hashes[-1].as_py() if len(selected_hashes) else None
    sample = hashed_df.filter(F.col("luck") <= cutoff).distinct().toArrow()
    return sample.sort_by([("label", "ascending"), ("luck", "ascending")])


def _build_examples(sample: pa.Table, counts: np.ndarray) -> list[Example]:
    ratios = np.stack([_log_count_ratios(counts, without=label) for label in (0, 1)])
    examples = []
    for batch in sample.to_batches():
        for chunk in split_batch_by_bytes(batch, BATCH_BYTES):
            labels = chunk["label"].to_numpy()
            text_indices, features = _extract_binary_features(chunk["text"])
            values = _normalise_features(
                text_indices, ratios[labels[text_indices], features]
            ).astype(np.float32)
            split_indices = np.searchsorted(text_indices, np.arange(1, len(labels)))
            examples += map(
                Example,
                np.split(features, split_indices),
                np.split(values, split_indices),
                (2 * labels - 1).tolist(),
            )
    return examples


def _normalise_features(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scale each text's feature values to an L2 norm just under 1, to remove the effect of text length."""
    return (
        values / np.sqrt(np.bincount(text_indices, values * values) + 1)[text_indices]
    )


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two arrays, in ascending order."""
    words = Words.of(texts)
    hashes = words.hashes()
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts())
    pairs = []
    for tokens, ngram_sizes in (
        (hashes, WORD_NGRAM_SIZES),
        (
            _hash_word_shapes(words, hashes + text_indices * GOLDEN_RATIO_64),
            SHAPE_NGRAM_SIZES,
        ),
    ):
        for ngram_size in ngram_sizes:
            features = hash_ngrams(tokens, ngram_size) >> (64 - FEATURE_BITS)
            start_text_indices = text_indices[: len(features)]
            end_text_indices = text_indices[ngram_size - 1 :]
            pairs.append(
                (start_text_indices << FEATURE_BITS | features)[
                    start_text_indices == end_text_indices
                ]
            )
    sorted_pairs = np.sort(np.concatenate(pairs)).view(np.int64)
    distinct_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
    return distinct_pairs >> FEATURE_BITS, (distinct_pairs & (FEATURES - 1)).astype(
        np.int32
    )


def _hash_word_shapes(words: Words, hashes_by_text: np.ndarray) -> np.ndarray:
    """Hash the shapes of each word's first and last two bytes, its binned length, and whether it repeats the previous word."""
    is_repeat = np.zeros(len(words), bool)
    is_repeat[1:] = hashes_by_text[1:] == hashes_by_text[:-1]
    shapes = (2 * np.minimum((words.stops - words.starts) // 3, 3) + is_repeat).astype(
        np.uint64
    )
    for byte_offsets in (
        words.starts,
        np.maximum(words.stops - 2, words.starts),
        words.stops - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[words.data[byte_offsets]]
    return mix64(shapes)
