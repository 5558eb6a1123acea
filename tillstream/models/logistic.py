"""Logistic regression on pre-aggregated rows, weighted by case count."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillstream.frames import cached, compact_partitions, project


def fit_predict(
    train_df: DataFrame, scoring_df: DataFrame, output_col: str, ridge: float
) -> DataFrame:
    """Fit on ``train_df`` (features, label, cases) and add the positive-class probability to ``scoring_df``.

    If either class is missing from the training data, every row gets the Laplace-smoothed positive rate.
    """
    with cached(train_df):
        counts = train_df.selectExpr("count(*)", "sum(cases)", "sum(label * cases)")
        num_rows, num_cases, num_positives = counts.first()
        if not num_positives or num_positives == num_cases:
            return project(
                scoring_df,
                "*",
                **{output_col: f"({num_positives or 0} + 1) / ({num_cases or 0} + 2)"},
            )
        estimator = LogisticRegression(
            weightCol="cases", regParam=ridge, maxIter=50, tol=1e-5
        )
        model = estimator.fit(compact_partitions(train_df, num_rows))
    predictions = model.transform(scoring_df)
    return predictions.select(
        *scoring_df.columns,
        vector_to_array(predictions["probability"])[1].alias(output_col),
    )
