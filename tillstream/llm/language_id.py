"""Language identification with a byte-level bidirectional recurrent network.

Each text is lower-cased and split into windows, which the network processes in parallel. It predicts
language probabilities for every byte, and these are mean-pooled per document. The whole text therefore
contributes to the prediction, while the number of sequential steps is independent of its length.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import compute_once, project, summarize
from tillstream.llm.arrays import map_texts, ranges, text_bytes
from tillstream.llm.documents import TEXT_EXPR
from tillstream.llm.gru import PADDING, Network, train

UNDETERMINED = "und"
WINDOW_BYTES = 64
MAX_LANGUAGES = 1000

_MAX_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and the trained classifier. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: Network | None


def fit_language_model(
    labelled_df: DataFrame,
    max_windows: int = 32_000,
    hidden_size: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, ignoring rows where either is null.

    The network is trained on at most ``max_windows`` windows of ``WINDOW_BYTES``, sampled from all parts
    of all texts and balanced across languages. Training is deterministic and independent of the input
    partitioning.
    """
    texts = project(labelled_df, lang="CAST(lang AS STRING)", text=TEXT_EXPR).filter(
        "lang IS NOT NULL AND text != ''"
    )
    texts = project(texts, "*", windows=f"ceil(octet_length(text) / {WINDOW_BYTES})")
    window_counts = summarize(texts, "lang", windows="sum(windows)").take(
        MAX_LANGUAGES + 1
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not window_counts:
        return LanguageModel((), None)
    sampling_rates = {
        lang: max_windows / len(window_counts) / num_windows
        for lang, num_windows in window_counts
    }
    sample = (
        _sample_windows(texts, sampling_rates)
        .orderBy("luck", "lang")
        .limit(max_windows)
        .toArrow()
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    symbols, _ = _split_into_windows(sample["content"].combine_chunks())
    return LanguageModel(tuple(languages), train(symbols, labels, hidden_size, steps))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and ``byte_share``.

    ``score`` is the pooled probability of the predicted language. ``byte_share`` is the fraction of bytes
    assigned to it, and is low for mixed-language texts. Ties go to the language that sorts first.

    Null texts and texts without letters get 'und' and zeros, as does every text if the model has no
    languages. Predictions depend only on ``text``, so null or duplicate ids and other columns have no
    effect. Empty input returns no rows.
    """
    prediction_schema = "struct<lang_pred: string, score: double, byte_share: double>"
    predictions = docs.select(
        "doc_id",
        map_texts(
            F.col("text"), partial(_identify_batch, model), prediction_schema
        ).alias("verdict"),
    )
    return predictions.select("doc_id", "verdict.*")


def _sample_windows(texts: DataFrame, sampling_rates: dict[str, float]) -> DataFrame:
    """Hash-sample windows at per-language rates, returning ``lang``, ``content`` and a uniform sort key ``luck``."""
    rate_col = F.create_map(*map(F.lit, chain.from_iterable(sampling_rates.items())))[
        F.col("lang")
    ]
    seeded_df = texts.withColumns({"seed": F.xxhash64("text"), "rate": rate_col})
    sample_key_expr = f"pmod(xxhash64(seed, w), {1 << 52}) / {1 << 52} / rate"
    sampled_df = compute_once(
        seeded_df,
        chosen=f"filter(sequence(0, windows - 1), w -> {sample_key_expr} < 1)",
    )
    lowercased_df = project(
        sampled_df.filter("size(chosen) > 0"), "*", bytes="CAST(lower(text) AS BINARY)"
    )
    content_expr = f"substring(bytes, w * {WINDOW_BYTES} + 1, {WINDOW_BYTES})"
    windows = project(
        project(lowercased_df, "*", w="explode(chosen)"),
        "lang",
        luck=sample_key_expr,
        content=content_expr,
    )
    return windows.filter("length(content) > 0")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (position, window) byte matrix and each window's text index. Each text's last window is padded."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = lengths[text_indices] - WINDOW_BYTES * ranges(
        np.zeros_like(window_counts), window_counts
    )
    symbols = np.full((len(text_indices), WINDOW_BYTES), PADDING, np.int16)
    symbols[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return symbols.T, text_indices


def _identify_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    predicted_langs = np.full(len(texts), UNDETERMINED, object)
    scores, byte_shares = np.zeros((2, len(texts)))
    if is_classifiable.any():
        mean_probabilities, label_shares = _pool_predictions(
            model, pc.utf8_lower(texts.filter(is_classifiable))
        )
        best_indices = np.arange(len(mean_probabilities)), mean_probabilities.argmax(
            axis=1
        )
        predicted_langs[is_classifiable] = np.array(model.languages, object)[
            best_indices[1]
        ]
        scores[is_classifiable], byte_shares[is_classifiable] = (
            mean_probabilities[best_indices],
            label_shares[best_indices],
        )
    columns = (
        pa.array(predicted_langs, pa.string()),
        pa.array(scores),
        pa.array(byte_shares),
    )
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "byte_share"])


def _pool_predictions(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return the mean per-byte probability and the fraction of bytes assigned, for each (text, language)."""
    symbols, text_indices = _split_into_windows(texts)
    totals = np.zeros((2, len(texts), len(model.languages)))
    for start in range(0, len(text_indices), _MAX_WINDOWS_PER_BATCH):
        batch_slice = slice(start, start + _MAX_WINDOWS_PER_BATCH)
        probabilities = model.network.probabilities(symbols[:, batch_slice])
        labels = probabilities == probabilities.max(axis=1, keepdims=True)
        non_padding_mask = symbols[:, None, batch_slice] != PADDING
        for total, values in zip(totals, (probabilities, labels)):
            np.add.at(
                total,
                text_indices[batch_slice],
                (values * non_padding_mask).sum(axis=0).T,
            )
    return totals / totals.sum(axis=2, keepdims=True)
