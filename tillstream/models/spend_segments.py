"""Segment subscribers by payment frequency and amount."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import (
    cached,
    run_in_parallel,
    compact_partitions,
    project,
    summarize,
)
from tillstream.functions.amounts import mean
from tillstream.storage import materialize


def cluster_phones_by_spend(
    payments: DataFrame, segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster phones with k-means on log payment count and log mean payment amount.

    Refunds are excluded. Phones with identical features are aggregated into one weighted training
    point. A run may assign a centroid to a single outlier, such as a reseller, so the lowest-cost
    model of ``num_runs`` is used. Segments are numbered in ascending order of typical spend.
    """
    phone_stats_df = materialize(
        summarize(
            payments.filter("phone IS NOT NULL AND money > 0"),
            "phone",
            payments="count(*)",
            avg_money=mean("money"),
        )
    )
    feature_vector = array_to_vector(F.expr("array(ln(payments), ln(avg_money))"))
    weighted_df = summarize(phone_stats_df, "payments", "avg_money", phones="count(*)")
    with cached(
        weighted_df.select("phones", feature_vector.alias("features"))
    ) as points_df:
        if (num_points := points_df.count()) < 2:
            return phone_stats_df.withColumn("segment", F.lit(0))
        fit_tasks = [
            partial(
                _fit_kmeans, compact_partitions(points_df, num_points), segments, seed
            )
            for seed in range(num_runs)
        ]
        best_model = min(
            run_in_parallel(phone_stats_df.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(range(len(centroids)), key=lambda i: centroids[i].sum())
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_spend))}), prediction)) - 1"
    return project(
        best_model.transform(phone_stats_df.withColumn("features", feature_vector)),
        *phone_stats_df.columns,
        segment=segment_expr,
    )


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    # An outlier can dominate a k-means|| initialisation step, so run one per centroid after the first.
    kmeans = KMeans(
        k=segments,
        initSteps=segments - 1,
        weightCol="phones",
        seed=seed,
        maxIter=100,
        tol=2e-3,
    )
    return kmeans.fit(points)
