"""Rank phones by anomaly score for fraud review."""

from pyspark.sql import DataFrame, Row

from tillstream.frames import project, summarize
from tillstream.functions.amounts import total
from tillstream.functions.times import MINUTE, bucket_number, hour_of_day
from tillstream.operators.lookup import Lookup, estimate_size_bytes
from tillstream.storage import materialize

SLOT_SECONDS = 10 * MINUTE
NIGHT_END_HOUR = 6
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_STDDEV = 0.1
# Maps each signal to its (event count, eligible payment count) columns.
_RATE_SIGNAL_COLUMNS = {
    "refunds": ("refunds", "payments"),
    "night": ("night_payments", "timed_payments"),
    "rapid": ("rapid_payments", "timed_payments"),
}


def compute_suspicion_scores(payments: DataFrame) -> DataFrame:
    """Compute each phone's score, rank (``place``, 1 is the most anomalous) and strongest signal.

    There are four signals: refunds, night payments, repeat payments within a ten-minute bucket,
    and the largest payment amount. Each is a log-likelihood ratio against the population
    baseline, so they sum to ``score``, and a phone with few payments needs a larger deviation
    than one with many. Payments without a valid timestamp contribute only to the refund and
    amount signals. Tied scores share a rank.
    """
    features_df = materialize(
        _build_phone_features(payments.filter("phone IS NOT NULL"))
    )
    baseline = _compute_baseline(features_df)
    signals = {
        name: _excess_rate_score_expr(count_col, trials_col, baseline[count_col])
        for name, (count_col, trials_col) in _RATE_SIGNAL_COLUMNS.items()
    }
    signals["amount"] = _large_payment_score_expr(
        baseline["quartiles"] or [0.0, 0.0, 0.0]
    )
    signal_scores_df = project(
        features_df, "*", **{f"{name}_score": sql for name, sql in signals.items()}
    )
    signal_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in signals
    )
    score_expr = f"round({' + '.join(f'{name}_score' for name in signals)}, 2)"
    scored_df = project(
        signal_scores_df,
        "*",
        score=score_expr,
        main_signal=f"if({score_expr} > 0, greatest({signal_structs}).name, NULL)",
    )
    score_ranks_df = materialize(_rank_scores(scored_df))
    ranked_df = Lookup(score_ranks_df, estimate_size_bytes(score_ranks_df)).attach(
        scored_df, "score = placed_score"
    )
    leading_cols = ("place", "phone", "score", "main_signal")
    return ranked_df.selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)}, placed_score)"
    )


def _build_phone_features(payments: DataFrame) -> DataFrame:
    slot_stats_df = summarize(
        payments,
        "phone",
        f"{bucket_number('paid_at', SLOT_SECONDS)} AS slot",
        payments="count(*)",
        timed_payments="count(paid_at)",
        amount=total("money"),
        largest_payment="max(abs(money))",
        refunds="count_if(money < 0)",
        night_payments=f"count_if({hour_of_day('paid_at')} < {NIGHT_END_HOUR})",
    )
    return summarize(
        slot_stats_df,
        "phone",
        payments="sum(payments)",
        timed_payments="sum(timed_payments)",
        amount=total("amount"),
        largest_payment="max(largest_payment)",
        refunds="sum(refunds)",
        night_payments="sum(night_payments)",
        rapid_payments="sum(greatest(timed_payments - 1, 0))",
    )


def _compute_baseline(features_df: DataFrame) -> Row:
    """Compute baseline statistics, weighting phones equally so high-volume ones can't dominate."""
    rate_exprs = {
        count_col: f"(coalesce(sum(try_divide({count_col}, {trials_col})), 0) + 0.5) / (count_if({trials_col} > 0) + 1)"
        for count_col, trials_col in _RATE_SIGNAL_COLUMNS.values()
    }
    quartiles_expr = (
        "percentile(round(log1p(largest_payment), 2), array(0.25, 0.5, 0.75))"
    )
    return summarize(features_df, **rate_exprs, quartiles=quartiles_expr).first()


def _excess_rate_score_expr(
    count_col: str, trials_col: str, baseline_rate: float
) -> str:
    """Return SQL for the binomial log-likelihood ratio of an event rate above the baseline."""
    rate = f"try_divide({count_col}, {trials_col})"
    baseline = f"{baseline_rate:.9e}"
    non_event_term = f"coalesce(({trials_col} - {count_col}) * ln((1 - {rate}) / (1 - {baseline})), 0)"
    return f"if({rate} > {baseline}, {count_col} * ln({rate} / {baseline}) + {non_event_term}, 0)"


def _large_payment_score_expr(quartiles: list[float]) -> str:
    """Return SQL for the log-normal log-likelihood ratio of a largest payment above the baseline."""
    q1, median, q3 = quartiles
    stddev = max((q3 - q1) / _NORMAL_IQR, _MIN_STDDEV)
    return f"pow(greatest(log1p(largest_payment) - {median}D, 0) / {stddev}D, 2) / 2"


def _rank_scores(scored_df: DataFrame) -> DataFrame:
    """Return the rank of each distinct score.

    Scores are sorted within log2 bands. Each band's rank offset comes from the phone counts of
    the higher bands, of which there are fewer than 64.
    """
    score_counts_df = summarize(
        scored_df, "score", "int(log2(1 + score)) AS band", phones="count(*)"
    )
    band_counts_df = summarize(score_counts_df, "band", phones="sum(phones)")
    exploded_df = project(band_counts_df, "phones", band="explode(sequence(0, band))")
    cumulative_counts_df = summarize(
        exploded_df, "band", phones_from_band="sum(phones)"
    )
    rank_expr = (
        "phones_from_band - sum(phones) OVER (PARTITION BY band ORDER BY score) + 1"
    )
    return project(
        score_counts_df.join(cumulative_counts_df, "band"),
        placed_score="score",
        place=rank_expr,
    )
