"""Predict which phones will make no payment in the coming month."""

from datetime import UTC, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tillstream.frames import summarize
from tillstream.functions.times import DAY, timestamp_literal, add_seconds
from tillstream.models.logistic import fit_predict
from tillstream.reports.subscribers import filter_with_phone_and_timestamp
from tillstream.storage import materialize


def _month_start(year: int, month: int) -> str:
    year_offset, month_index = divmod(month - 1, 12)
    return timestamp_literal(
        datetime(year + year_offset, month_index + 1, 1, tzinfo=UTC)
    )


def _quantized_log(value_expr: str) -> str:
    """Return SQL for log1p rounded to 0.1, so similar histories aggregate into one training row."""
    return f"round(log1p({value_expr}), 1)"


def score_lapses(payments: DataFrame, year: int, month: int) -> DataFrame:
    """Predict the probability of no payment in the given month for each phone that paid before it.

    The model is trained with the cutoff shifted back one month, so no data from the target month
    leaks into the predictions. ``lapsed`` is the actual outcome, included for model evaluation.
    """
    cutoffs_expr = f"""stack(2,
        true, {_month_start(year, month - 1)}, {_month_start(year, month)},
        false, {_month_start(year, month)}, {_month_start(year, month + 1)}
    ) AS (is_training, asked_at, month_end)"""
    prior_payment_time = "unix_seconds(if(paid_at < asked_at, paid_at, NULL))"
    in_last_30_days = (
        f"paid_at < asked_at AND paid_at >= {add_seconds('asked_at', -30 * DAY)}"
    )
    features = {
        "recency": _quantized_log(
            f"(unix_seconds(asked_at) - max({prior_payment_time})) / {DAY}"
        ),
        "tenure": _quantized_log(
            f"(unix_seconds(asked_at) - min({prior_payment_time})) / {DAY}"
        ),
        "frequency": _quantized_log(f"count({prior_payment_time})"),
        "recent_frequency": _quantized_log(f"count_if({in_last_30_days})"),
    }
    features_df = materialize(
        summarize(
            filter_with_phone_and_timestamp(payments).selectExpr(
                "phone", "paid_at", cutoffs_expr
            ),
            "phone",
            "is_training",
            "asked_at",
            past_payments=f"count({prior_payment_time})",
            lapsed="if(bool_or(paid_at >= asked_at AND paid_at < month_end), 0, 1)",
            **features,
        ).filter("past_payments > 0")
    )
    training_df = summarize(
        features_df.filter("is_training"),
        *features,
        "lapsed AS label",
        cases="count(*)",
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    inference_df = assembler.transform(features_df.filter("NOT is_training"))
    predictions_df = fit_predict(
        assembler.transform(training_df), inference_df, "lapse_probability", ridge=0.01
    )
    return predictions_df.select(
        "phone", "past_payments", "lapsed", "lapse_probability"
    )
