"""Early prediction of whether a pass will be ticketed, based on its first readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import clamp
from kerbline.learning.classifier import train_classifier
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.radar.passes import (
    PASS_KEY,
    Rules,
    classify_speed,
    find_passes_with_first_speeds,
)

EARLY_READINGS = 3

# Speed differences are clipped to this many km/h; larger ones add no signal about the verdict.
_SPEED_SCALE_KMH = 25.0

# Smoothing pseudo-count: a radar's mean drift gets half weight once it has this many passes.
_PRIOR_PASSES = 10


def predict_tickets(
    readings: DataFrame, cutoff: datetime, rules: Rules = Rules()
) -> DataFrame:
    """Train on passes started before ``cutoff`` and predict a ticket ``probability`` for the rest.

    Features use only the first three speeds and the radar's historical drift from early median
    speed to overall average speed. Passes with fewer than three readings are excluded.
    """
    passes = find_passes_with_first_speeds(readings, rules.gap, EARLY_READINGS)
    first, second, third = (F.get("speeds", index) for index in range(EARLY_READINGS))
    median = F.get(F.sort_array("speeds"), 1)
    speed_deltas = {
        "median_excess": median - rules.limit,
        "mean_excess": (first + second + third) / EARLY_READINGS - rules.limit,
        "latest_excess": third - rules.limit,
        "trend": third - first,
        "later_drift": F.col("avg_speed") - median,
    }
    features_df = materialise(
        classify_speed(passes, rules.limit)
        .filter(F.col("readings") >= EARLY_READINGS)
        .select(
            *PASS_KEY,
            "is_ticketed",
            *(
                clamp(delta, -_SPEED_SCALE_KMH, _SPEED_SCALE_KMH).alias(name)
                for name, delta in speed_deltas.items()
            ),
        )
    )
    is_training = F.col("pass_start") < cutoff
    smoothed_drift = (F.sum("later_drift") / (F.count("*") + _PRIOR_PASSES)).alias(
        "radar_drift"
    )
    drift_by_radar = (
        features_df.filter(is_training).groupBy("radar_id").agg(smoothed_drift)
    )
    examples = join_null_safe(features_df, drift_by_radar, ["radar_id"], "left").fillna(
        0.0, ["radar_drift"]
    )
    features = ["median_excess", "mean_excess", "latest_excess", "trend", "radar_drift"]
    model = train_classifier(examples.filter(is_training), features, "is_ticketed")
    return examples.filter(~is_training).select(
        *PASS_KEY, model.probability().alias("probability")
    )
