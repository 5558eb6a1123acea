"""Predict recharge failures from the features available at request time."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from tillstream.frames import project, summarize
from tillstream.functions.times import hour_of_day, timestamp_literal
from tillstream.models.logistic import fit_predict
from tillstream.operators.classify import filter_recharges
from tillstream.storage import materialize

_CATEGORIES = {
    "code": "province_code",
    "hour_of_day": hour_of_day("request_minute"),
    "fee_band": """CASE
        WHEN charge_fee IS NULL THEN 'missing'
        WHEN charge_fee <= 0 THEN 'not positive'
        ELSE string(floor(log2(charge_fee)))
    END""",
}


def score_failures(messages: DataFrame, train_before: datetime) -> DataFrame:
    """Train on recharges requested before ``train_before`` and predict failure probabilities for the rest.

    The features are the province code, the hour of day and the log2 bucket of the fee. They are
    hashed, so a code not seen in training is scored like an average one.
    """
    features_df = materialize(
        project(
            filter_recharges(messages),
            "seq",
            "failed",
            is_past=f"request_minute < {timestamp_literal(train_before)}",
            **_CATEGORIES,
        )
    )
    feature_cols = list(_CATEGORIES)
    training_df = summarize(
        features_df.filter("is_past"),
        *feature_cols,
        "failed AS label",
        cases="count(*)",
    )
    hasher = FeatureHasher(
        numFeatures=1 << 15, inputCols=feature_cols, categoricalCols=feature_cols
    )
    hasher.setOutputCol("features")
    inference_df = hasher.transform(features_df.filter("NOT is_past"))
    predictions_df = fit_predict(
        hasher.transform(training_df), inference_df, "fail_probability", ridge=0.01
    )
    return predictions_df.select("seq", "failed", "fail_probability")
