"""Find verdicts that are invalid, duplicated or superseded by late readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MICROSECOND,
    MINUTE,
    seconds_between,
    shift_timestamp,
)
from kerbline.functions.numbers import is_finite, is_finite_pair
from kerbline.operators.sessions import (
    Measure,
    merge_spans,
    sessions,
    with_session_measures,
)
from kerbline.radar.passes import (
    PASS_KEY,
    RADAR_VEHICLE_KEY,
    Rules,
    classify_speed,
    find_passes,
    mean_speed,
    speed_measures,
)
from kerbline.radar.readings import PLAUSIBLE_KMH_RANGE
from kerbline.warehouse.history import deduplicate_tickets, filter_known_vehicles


def find_rule_violations(
    history: DataFrame, sections: DataFrame, speed_limit: float = Rules.limit
) -> DataFrame:
    """Return one row per verdict and violated enforcement rule. Valid verdicts are not shuffled."""
    is_ticketed = F.col("is_ticketed")
    has_speed = is_finite("avg_speed")
    has_photo = F.col("image_url").isNotNull()
    has_plate = F.col("license_plate").isNotNull()
    checks = {
        "missing_field": F.col("vehicle_id").isNull()
        | is_ticketed.isNull()
        | ~has_speed,
        "wrong_flag": has_speed & (is_ticketed != (F.col("avg_speed") > speed_limit)),
        "bad_coordinates": ~is_finite_pair("coordinates"),
        "ticket_without_photo": is_ticketed & ~has_photo,
        "evidence_without_ticket": ~is_ticketed & (has_plate | has_photo),
        "unknown_radar": F.col("is_listed").isNull(),
    }
    violation = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in checks.items()))
    )
    known_radars = sections.select("radar_id", F.lit(True).alias("is_listed"))
    return (
        history.join(known_radars, "radar_id", "left")
        .select("verdict_id", violation.alias("violation"), "radar_id")
        .filter(F.col("violation").isNotNull())
        .distinct()
    )


def find_double_tickets(history: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Find tickets at most ``max_gap`` after the previous ticket for the same vehicle and camera.

    Tickets are sessionized, and each duplicate references its session's first ticket as
    ``original_id``.
    """
    tickets = deduplicate_tickets(
        filter_known_vehicles(history), *RADAR_VEHICLE_KEY, "event_time"
    )
    measures = {"original": Measure(F.min, F.struct("event_time", "verdict_id"))}
    sessionized = with_session_measures(
        tickets, RADAR_VEHICLE_KEY, max_gap + MICROSECOND, measures
    )
    return sessionized.filter(
        F.col("verdict_id") != F.col("original.verdict_id")
    ).select(
        "verdict_id",
        *RADAR_VEHICLE_KEY,
        F.col("original.verdict_id").alias("original_id"),
        seconds_between("original.event_time", "event_time").alias("seconds_after"),
    )


def find_late_corrections(
    readings: DataFrame, rules: Rules = Rules(), late_threshold: timedelta = Rules.gap
) -> DataFrame:
    """For each pass with late readings, compare its final verdict with the on-time verdicts.

    On-time and late readings are sessionized separately and then merged into complete passes, so
    the readings are scanned only once.
    """
    is_late = F.col("is_late")
    flagged_readings = readings.withColumn(
        "is_late", F.col("arrival_time") > shift_timestamp("event_time", late_threshold)
    )
    count_exprs = {
        "late_readings": F.when(is_late, F.col("readings")).otherwise(0),
        "early_passes": (~is_late).cast("int"),
        "early_tickets": (~is_late & (mean_speed() > rules.limit)).cast("int"),
    }
    partial_passes = sessions(
        flagged_readings, [*RADAR_VEHICLE_KEY, "is_late"], rules.gap, speed_measures()
    )
    combiners = dict.fromkeys([*speed_measures(), *count_exprs], F.sum)
    is_ticketed = mean_speed() > rules.limit
    return (
        merge_spans(
            partial_passes.withColumns(count_exprs),
            RADAR_VEHICLE_KEY,
            rules.gap,
            combiners,
        )
        .filter(F.col("late_readings") > 0)
        .select(
            *RADAR_VEHICLE_KEY,
            F.col("first_time").alias("pass_start"),
            "late_readings",
            is_ticketed.alias("is_ticketed"),
            "early_passes",
            "early_tickets",
            (is_ticketed.cast("int") - F.col("early_tickets")).alias("ticket_change"),
        )
    )


def find_glitch_verdicts(readings: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Find passes whose verdict changes when implausible speeds are excluded.

    Such speeds include sensor error codes. Both wrongly issued and missed tickets are reported. A
    pass with no plausible readings is expected to have no ticket.
    """
    is_plausible = F.col("speed").between(*PLAUSIBLE_KMH_RANGE)
    measures = {
        "glitches": Measure(F.sum, (~is_plausible).cast("int")),
        "plausible_sum": Measure(F.sum, F.when(is_plausible, F.col("speed"))),
    }
    plausible_speed = F.try_divide(
        "plausible_sum", F.col("readings") - F.col("glitches")
    )
    should_be_ticketed = F.coalesce(plausible_speed > rules.limit, F.lit(False))
    return (
        classify_speed(find_passes(readings, rules.gap, measures), rules.limit)
        .filter(F.col("is_ticketed") != should_be_ticketed)
        .withColumn("plausible_speed", plausible_speed)
        .select(*PASS_KEY, "is_ticketed", "avg_speed", "plausible_speed", "glitches")
    )
