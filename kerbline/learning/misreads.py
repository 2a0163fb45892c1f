"""Predict the probability that a ticket's plate was misread."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_hour
from kerbline.functions.plates import PLATE_PATTERN
from kerbline.learning.classifier import train_classifier
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.plates.identity import (
    get_most_common_plates,
    count_plate_reads,
    get_verdicts_with_plates,
)
from kerbline.plates.reviews import with_reviewed_plate
from kerbline.warehouse.history import deduplicate_tickets, filter_known_vehicles

_DAYLIGHT_HOUR_RANGE = (6, 19)

# A plate within this edit distance of the vehicle's most common plate is treated as an OCR error
# rather than a different plate.
_NEAR_MATCH_MAX_EDITS = 2

# Smoothing prior: a camera's observed OCR error rate gets half weight at this many tickets.
_PRIOR_TICKETS = 20

_FEATURES = (
    "agreement",
    "is_one_off",
    "is_slip",
    "is_malformed",
    "at_night",
    "radar_slips",
)


def predict_misread_risk(
    history: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on reviewed tickets before the cutoff and predict a misread ``risk`` for later ones.

    The features do not depend on reviews. They cover agreement with the vehicle's other plate
    reads, the plate format, the time of day and the camera's rate of likely OCR errors.
    """
    tickets = materialise(_build_features(history))
    ocr_error_rate = (F.count_if("is_slip") / (F.count("*") + _PRIOR_TICKETS)).alias(
        "radar_slips"
    )
    examples = join_null_safe(
        tickets, tickets.groupBy("radar_id").agg(ocr_error_rate), ["radar_id"]
    )
    examples = examples.withColumns(
        {name: F.col(name).cast("double") for name in _FEATURES}
    )
    is_before_cutoff = F.col("event_time") < cutoff
    training_df = materialise(
        with_reviewed_plate(examples.filter(is_before_cutoff), reviews)
        .filter(F.col("reviewed_plate").isNotNull())
        .select(
            *_FEATURES,
            (F.col("read_plate") != F.col("reviewed_plate")).alias("is_misread")
        )
    )
    model = train_classifier(training_df, _FEATURES, "is_misread")
    return examples.filter(~is_before_cutoff).select(
        "verdict_id", model.probability().alias("risk")
    )


def _build_features(history: DataFrame) -> DataFrame:
    tickets = deduplicate_tickets(
        get_verdicts_with_plates(history),
        "radar_id",
        "vehicle_id",
        "event_time",
        "image_url",
        "read_plate",
    )
    read_counts = count_plate_reads(filter_known_vehicles(tickets))
    plate_stats = join_null_safe(
        read_counts, get_most_common_plates(read_counts), ["vehicle_id"]
    )
    edit_distance = F.levenshtein("read_plate", "usual_plate", _NEAR_MATCH_MAX_EDITS)
    features = {
        # The smoothed fraction of the vehicle's other tickets with the same plate.
        "agreement": F.coalesce(
            (F.col("reads") - 0.5) / F.col("all_reads"), F.lit(0.5)
        ),
        "is_one_off": F.coalesce(
            (F.col("reads") == 1) & (F.col("all_reads") > 1), F.lit(False)
        ),
        "is_slip": F.coalesce(edit_distance > 0, F.lit(False)),
        "is_malformed": ~F.col("read_plate").rlike(PLATE_PATTERN),
        "at_night": ~utc_hour("event_time").between(*_DAYLIGHT_HOUR_RANGE),
    }
    joined_df = join_null_safe(
        tickets, plate_stats, ["vehicle_id", "read_plate"], "left"
    )
    return joined_df.withColumns(features).select(*tickets.columns, *features)
