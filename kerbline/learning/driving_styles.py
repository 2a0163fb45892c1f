"""Clustering of passes by their speed profile along the section."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.plans.scratch import materialise
from kerbline.radar.passes import PASS_KEY, Rules, find_passes_with_first_speeds
from kerbline.radar.readings import PLAUSIBLE_KMH_RANGE
from kerbline.sections.geometry import POINTS_PER_SECTION


def build_speed_profiles(readings: DataFrame, gap: timedelta = Rules.gap) -> DataFrame:
    """Return mean-centred speeds for passes with one plausible speed per measuring point."""
    profile = F.transform("speeds", lambda speed: speed - F.col("avg_speed"))
    return (
        find_passes_with_first_speeds(readings, gap, POINTS_PER_SECTION)
        .filter(F.col("readings") == POINTS_PER_SECTION)
        .filter(F.forall("speeds", lambda speed: speed.between(*PLAUSIBLE_KMH_RANGE)))
        .select(*PASS_KEY, profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each pass a ``cluster_id`` from the lowest-cost of several seeded k-means runs."""
    materialised = materialise(profiles)
    if materialised.isEmpty():
        return materialised.select(*PASS_KEY, F.lit(0).alias("cluster_id"))
    features_df = materialised.withColumn("features", array_to_vector("profile"))
    # MLlib's block solver fails when there are fewer distinct profiles than clusters.
    estimator = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=1e-3, solver="row"
    )
    models = (estimator.setSeed(seed).fit(features_df) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*PASS_KEY, "cluster_id")
