"""Sessionise readings into passes and compute their verdicts.

A pass is one vehicle's trip through one road section. Its verdict says whether it is fined.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import SECOND, shift_timestamp, slot
from kerbline.functions.numbers import split_for_exact_sum
from kerbline.operators.routing import split_by_tag
from kerbline.operators.sessions import Measure, Measures, concatenate, sessions

RADAR_VEHICLE_KEY = ("radar_id", "vehicle_id")
PASS_KEY = (*RADAR_VEHICLE_KEY, "pass_start")

# The names of the two outputs that verdicts are routed to.
FINED = "fined_vehicles"
NON_FINED = "non_fined_vehicles"
OUTCOMES = (FINED, NON_FINED)


@dataclass(frozen=True)
class Rules:
    """A pass ends after ``gap`` without a reading and is fined above a mean of ``limit`` km/h."""

    gap: timedelta = 15 * SECOND
    limit: float = 40.0


def speed_measures(speed: Column | None = None) -> Measures:
    """Return the sums used to compute the mean speed.

    The sums are order-independent, so a fine never depends on the order of the readings.
    """
    coarse, remainder = split_for_exact_sum(F.col("speed") if speed is None else speed)
    sum_inputs = {
        "readings": F.lit(1),
        "coarse_speeds": coarse,
        "rest_of_speeds": remainder,
    }
    return {name: Measure(F.sum, column) for name, column in sum_inputs.items()}


def mean_speed() -> Column:
    """Return the mean speed, computed from the ``speed_measures`` columns."""
    return (F.col("coarse_speeds") + F.col("rest_of_speeds")) / F.col("readings")


def find_passes(
    readings: DataFrame, gap: timedelta, extra_measures: Measures | None = None
) -> DataFrame:
    """Sessionise batch or streaming readings into passes.

    A pass has ``pass_start``, its last reading's ``event_time``, ``lat`` and ``lon``, ``pass_end``
    one gap later, the number of ``readings``, their ``avg_speed`` and any extra measures. Its size
    is constant regardless of the number of readings.
    """
    last_reading = Measure(F.max, F.struct("event_time", "message_id", "lat", "lon"))
    measures = {**speed_measures(), "last": last_reading, **(extra_measures or {})}
    return sessions(readings, RADAR_VEHICLE_KEY, gap, measures).select(
        *RADAR_VEHICLE_KEY,
        F.col("first_time").alias("pass_start"),
        shift_timestamp("last_time", gap).alias("pass_end"),
        F.col("last_time").alias("event_time"),
        "readings",
        mean_speed().alias("avg_speed"),
        "last.lat",
        "last.lon",
        *(extra_measures or {}),
    )


def find_passes_with_speeds(readings: DataFrame, gap: timedelta) -> DataFrame:
    """Return passes with an ordered ``speeds`` array, which grows with the number of readings."""
    all_speeds = Measure(
        concatenate, F.array(F.struct("event_time", "message_id", "speed"))
    )
    passes = find_passes(readings, gap, {"speeds": all_speeds})
    return passes.withColumn("speeds", F.col("speeds.speed"))


def find_passes_with_first_speeds(
    readings: DataFrame, gap: timedelta, max_speeds: int
) -> DataFrame:
    """Return batch passes with ``readings``, ``avg_speed`` and the first ``max_speeds`` ``speeds``.

    Only the first ``max_speeds`` readings of each time bucket of length ``gap`` are collected.
    """
    bucket_window = Window.partitionBy(*RADAR_VEHICLE_KEY, slot("event_time", gap))
    ranked = readings.withColumn(
        "position",
        F.row_number().over(bucket_window.orderBy("event_time", "message_id")),
    )
    timed_speed = F.array(F.struct("event_time", "message_id", "speed"))
    first_speeds = Measure(
        concatenate, F.when(F.col("position") <= max_speeds, timed_speed)
    )
    return sessions(
        ranked, RADAR_VEHICLE_KEY, gap, {**speed_measures(), "early": first_speeds}
    ).select(
        *RADAR_VEHICLE_KEY,
        F.col("first_time").alias("pass_start"),
        "readings",
        mean_speed().alias("avg_speed"),
        F.slice("early.speed", 1, max_speeds).alias("speeds"),
    )


def classify_speed(passes: DataFrame, speed_limit: float) -> DataFrame:
    """Add ``is_ticketed``. A mean speed exactly at the limit is not fined."""
    return passes.withColumn("is_ticketed", F.col("avg_speed") > speed_limit)


def compute_verdicts(readings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return one verdict per pass."""
    return classify_speed(find_passes(readings, rules.gap), rules.limit)


def outcome() -> Column:
    return F.when(F.col("is_ticketed"), FINED).when(~F.col("is_ticketed"), NON_FINED)


def split_outcomes(verdicts: DataFrame) -> dict[str, DataFrame]:
    """Split verdicts into two DataFrames, keyed by ``FINED`` and ``NON_FINED``."""
    return split_by_tag(verdicts, outcome(), OUTCOMES)


def count_outcomes(
    verdicts: DataFrame, observation: Observation | str = "outcomes"
) -> DataFrame:
    """Count both outcomes as observed metrics, without an extra scan of the data.

    A batch job reads the counts from its ``Observation``. A streaming query reports them under the
    given name in the progress of each micro-batch.
    """
    metrics = [F.count_if(outcome() == name).alias(name) for name in OUTCOMES]
    return verdicts.observe(observation, *metrics)
