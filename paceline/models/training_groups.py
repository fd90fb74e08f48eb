"""Clusters athletes into training groups by their sport mix, for fairer cohort comparisons."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.models.learning import feature_vector
from paceline.session import checkpoint, run_concurrently
from paceline.settings import DEFAULTS, OTHER_SPORT, Settings

NUM_CLUSTERS = 5
MIN_WORKOUTS = 20
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4


def cluster_athletes(
    sessions: DataFrame, settings: Settings = DEFAULTS, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return session shares by sport and the cluster ``group_no`` for athletes with enough data."""
    named_sports = [sport for sport in settings.sports if sport != OTHER_SPORT]
    filters = {sport: F.col("sport") == sport for sport in named_sports}
    filters[OTHER_SPORT] = ~F.col("sport").isin(named_sports)
    shares = {
        f"{sport}_share": F.count_if(cond) / F.count("*")
        for sport, cond in filters.items()
    }
    features = checkpoint(
        sessions.groupBy("athlete_id")
        .agg(
            F.count("*").alias("sessions"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .where(F.col("sessions") >= MIN_WORKOUTS)
        .select(
            "athlete_id",
            *shares,
            feature_vector({name: F.col(name) for name in shares}),
        )
    )
    if len(features.select(*shares).distinct().take(2)) < 2:
        return features.withColumn("group_no", F.lit(0)).drop("features")
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="group_no")
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        sessions.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
