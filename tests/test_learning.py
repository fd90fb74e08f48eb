"""Tests for fitting and applying a model in a previously used Spark session."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from paceline.models.learning import feature_vector, fit_and_transform
from paceline.store.tables import TableSet
from tests.support import collect_column


def test_classifier_scores_rows_after_store_write_in_same_session(spark, tmp_path):
    TableSet(spark, str(tmp_path)).change(
        lambda txn: txn.overwrite("n", spark.range(1))
    )
    label = (F.col("id") >= 5).cast("double").alias("label")
    labeled_df = spark.range(10).select(
        "id", label, feature_vector({"id": F.col("id")})
    )

    scored_df = fit_and_transform(LogisticRegression(maxIter=5), labeled_df, labeled_df)
    assert (
        collect_column(scored_df.select("id", "prediction"), "prediction", "id")
        == [0] * 5 + [1] * 5
    )
