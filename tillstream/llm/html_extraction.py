"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation" (2009).
Each word is scored by its probability of being content, each tag is penalized in proportion to its
probability of not being content, and a single linear scan finds the best contiguous region.

Probabilities are estimated from token counts on labelled pages. Labels come from a manually added
``data-content`` attribute on the content element, or are inferred from an ``<article>`` or ``<main>``.
Each page is also counted with these landmarks ignored, to learn weights for pages that have none.
A few hand-labelled pages are bundled with the package, so extraction works without extra training data.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project, summarize
from tillstream.llm.arrays import Columns, map_batches, map_texts
from tillstream.llm.html_tokens import Token, tokenize

# Penalty for a definite non-content tag, relative to a score of 1 for a definite content word.
TAG_COST = 5.0
# Pseudo-count given to a general estimate when it is the prior for a more specific feature.
PRIOR_TOKENS = 4

# From general to specific: 'word' or 'tag', location relative to the landmark, zone, element.
Feature = tuple[str, ...]


class TokenWeights:
    """Token weights by feature, estimated from counts keyed by ``(feature, is_content)``."""

    def __init__(self, counts: Mapping[tuple[Feature, bool], int]) -> None:
        self._counts: Counter[tuple[Feature, bool]] = Counter()
        self._weights: dict[Feature, float] = {}
        for (feature, is_content), count in counts.items():
            for depth in range(1, len(feature) + 1):
                self._counts[feature[:depth], is_content] += count

    def __getitem__(self, feature: Feature) -> float:
        """Return the weight, positive for words and negative for tags. Rare features back off to general ones."""
        if feature not in self._weights:
            prob = 0.5
            for depth in range(1, len(feature) + 1):
                positives = self._counts[feature[:depth], True]
                negatives = self._counts[feature[:depth], False]
                prob = (positives + PRIOR_TOKENS * prob) / (
                    positives + negatives + PRIOR_TOKENS
                )
            prob = min(max(prob, 1e-6), 1 - 1e-6)
            self._weights[feature] = (
                prob if feature[0] == "word" else TAG_COST * (prob - 1)
            )
        return self._weights[feature]


def fit_token_weights(pages: DataFrame, max_pages: int = 5_000) -> TokenWeights:
    """Fit token weights on the bundled pages and a sample of at most ``max_pages`` distinct ``html`` values.

    Null and unlabelled pages contribute no counts.
    """
    counts = _count_tokens(
        page.read_text("utf-8")
        for page in (files(__package__) / "labelled_pages").iterdir()
    )
    hashed_pages = project(
        pages.filter("html IS NOT NULL"),
        page="CAST(html AS STRING)",
        luck="xxhash64(html)",
    )
    cutoff = (
        hashed_pages.select("luck")
        .orderBy("luck")
        .limit(max_pages)
        .select(F.max("luck"))
        .first()[0]
    )
    sample = hashed_pages.filter(F.col("luck") <= cutoff).select("page").distinct()
    batch_counts = map_batches(
        sample, _count_batch, "feature array<string>, is_content boolean, tokens bigint"
    )
    for feature, is_content, count in summarize(
        batch_counts, "feature", "is_content", tokens="sum(tokens)"
    ).collect():
        counts[tuple(feature), is_content] += count
    return TokenWeights(counts)


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Apply ``main_text`` to each row's full ``html`` and return ``page_id``, ``url`` and ``text``.

    Pages that are null, empty or have no content yield an empty string. Rows are processed independently,
    so null or duplicate ids and other columns have no effect. Empty input returns no rows.
    """
    return pages.select(
        "page_id",
        "url",
        map_texts(F.col("html"), partial(_extract_batch, weights), "string").alias(
            "text"
        ),
    )


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text blocks of the highest-scoring region, with whitespace collapsed, joined by blank lines.

    Boilerplate text, such as an ad between two paragraphs, scores zero and is excluded from the output.
    """
    tokens = tokenize(html)
    scores = [
        (
            0.0
            if token.tag is None and token.context.zone == "furniture"
            else count * weights[feature]
        )
        for token, (feature, count) in zip(
            tokens, _extract_features(tokens, _find_narrowest_landmark(tokens))
        )
    ]
    blocks: list[list[str]] = [[]]
    for token in tokens[find_best_region(scores)]:
        if token.ends_block:
            blocks.append([])
        elif token.context.zone != "furniture":
            blocks[-1].append(token.text)
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, position + 1)
            best_sum = running_sum
    return best_region


def _extract_batch(weights: TokenWeights, pages: pa.Array) -> pa.Array:
    return pa.array(
        [main_text(html, weights) for html in pages.to_pylist()], pa.string()
    )


def _find_narrowest_landmark(tokens: Iterable[Token]) -> int:
    """Return the most specific landmark level that contains non-boilerplate text, or 0 if there is none."""
    text_tokens = (
        token
        for token in tokens
        if token.context.zone != "furniture" and token.text.strip()
    )
    return max((token.context.landmark for token in text_tokens), default=0)


def _extract_features(
    tokens: Iterable[Token], landmark: int
) -> Iterator[tuple[Feature, int]]:
    """Yield each token's feature and the number of words or tags it represents."""
    for tag, text, context in tokens:
        location = (
            "unmarked"
            if not landmark
            else "inside" if context.landmark >= landmark else "outside"
        )
        if tag:
            yield ("tag", location, context.zone, tag), 1
        else:
            yield ("word", location, context.zone, context.block), len(text.split())


def _count_tokens(pages: Iterable[str]) -> Counter[tuple[Feature, bool]]:
    counts: Counter[tuple[Feature, bool]] = Counter()
    for tokens in map(tokenize, pages):
        landmark = _find_narrowest_landmark(tokens)
        labels = [token.context.labelled for token in tokens]
        if not any(labels):
            labels = [0 < landmark <= token.context.landmark for token in tokens]
        for feature_landmark in {0, landmark} if any(labels) else ():
            for (feature, count), is_content in zip(
                _extract_features(tokens, feature_landmark), labels
            ):
                counts[feature, is_content] += count
    return counts


def _count_batch(batch: pa.RecordBatch) -> Columns:
    counts = _count_tokens(batch["page"].to_pylist())
    return {
        "feature": [feature for feature, _ in counts],
        "is_content": [is_content for _, is_content in counts],
        "tokens": list(counts.values()),
    }
