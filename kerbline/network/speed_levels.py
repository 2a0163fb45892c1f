"""Separate radar effects on speed (fast roads, measurement bias) from vehicle effects."""

from pyspark.sql import DataFrame

from kerbline.functions.numbers import is_finite
from kerbline.operators.effects import fit_group_effects
from kerbline.warehouse.history import deduplicate_verdicts, filter_known_vehicles


def radar_speed_effects(history: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each radar's mean speed, both raw and adjusted for its vehicle mix."""
    valid_readings = filter_known_vehicles(history).filter(is_finite("avg_speed"))
    verdicts = deduplicate_verdicts(
        valid_readings, "radar_id", "vehicle_id", "avg_speed"
    )
    effects = fit_group_effects(
        verdicts.drop("verdict_id").toDF("group", "member", "value"), penalty
    )
    return effects.toDF("radar_id", "passes", "raw_speed", "adjusted_speed")
