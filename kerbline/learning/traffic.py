"""Model weekly traffic seasonality for forecasting and anomaly detection.

A location's estimate for each hour of the week is shrunk towards its share of the citywide profile,
and approaches its own counts as they grow. This stabilises estimates for low-traffic locations.
Verdicts are aggregated to hourly counts first, so later stages do not grow with traffic volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    shift_timestamp,
    slot,
    time_bucket_start,
    utc_hour,
    utc_weekday,
)
from kerbline.functions.numbers import clamp, finite_or_null
from kerbline.operators.joins import join_null_safe
from kerbline.operators.sessions import sessions
from kerbline.plans.scratch import materialise
from kerbline.warehouse.history import deduplicate_verdicts, pass_count, with_district

HOURS_PER_WEEK = WEEK // HOUR

# A location's own counts and the citywide profile have equal weight at this many expected passes.
_PRIOR_PASSES = 50

# Exponential decay for forecasts: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.8

# Clamp each pass to this many standard deviations from the median speed, so that a single speeding
# vehicle cannot make an hour anomalous.
_MAX_DEVIATION = 2.0

# Baseline hour-to-hour variation, regardless of sample size: for speed as a fraction of the
# standard deviation, and for volume as a fraction of the expected volume.
_NATURAL_SPEED_VARIATION = 0.2
_NATURAL_VOLUME_VARIATION = 0.1


def forecast_passes(
    history: DataFrame, sections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast hourly passes per district for the week from ``cutoff``, which must be on the hour."""
    districts = sections.select("radar_id", "district").dropna()
    past_verdicts = deduplicate_verdicts(
        history.filter(F.col("event_time") < cutoff), "radar_id", _hour_bucket()
    )
    counts = (
        past_verdicts.join(districts, "radar_id")
        .groupBy("district", "hour")
        .agg(pass_count())
    )
    start_hour = slot(F.lit(cutoff), HOUR)
    weight = F.pow(
        F.lit(_WEEKLY_DECAY), F.floor((start_hour - 1 - F.col("hour")) / HOURS_PER_WEEK)
    )
    seasonality = _fit_weekly_seasonality(
        _fill_missing_hours(materialise(counts), "district"), "district", weight
    )
    forecast_hours = F.explode(F.sequence(start_hour, start_hour + HOURS_PER_WEEK - 1))
    return (
        districts.select("district")
        .distinct()
        .withColumn("hour", forecast_hours)
        .withColumn("hour_of_week", _hour_of_week())
        .join(seasonality, ["district", "hour_of_week"], "left")
        .select(
            "district",
            _hour_start(),
            F.coalesce("expected", F.lit(0.0)).alias("forecast"),
        )
    )


def find_anomalies(
    history: DataFrame, sections: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each radar's hours whose absolute volume or speed z-score exceeds ``threshold``.

    ``finding`` is ``closure`` for abnormally low volume (which a camera outage also causes),
    ``surge`` for abnormally high volume, ``accident`` for very slow traffic and ``faulty_camera``
    for speeds far above the radar's median. ``score`` is the larger absolute z-score.

    A radar is fitted and scored only while in service, excluding hours with no verdicts from any
    radar. This keeps outlier timestamps and newly installed cameras from distorting the baseline.
    """
    counts = materialise(_aggregate_hourly_speeds(history))
    hourly_df = materialise(_fill_service_hours(counts))
    volume_z = F.col("volume_score")
    speed_z = F.col("speed_score")
    finding = (
        F.when(
            F.abs(speed_z) > F.abs(volume_z),
            F.when(speed_z < 0, "accident").otherwise("faulty_camera"),
        )
        .when(volume_z < 0, "closure")
        .otherwise("surge")
    )
    scored_df = (
        hourly_df.withColumn("hour_of_week", _hour_of_week())
        .join(
            _fit_weekly_seasonality(hourly_df, "radar_id", F.lit(1.0)),
            ["radar_id", "hour_of_week"],
        )
        .withColumns(
            {"volume_score": _volume_z_score(), "speed_score": _speed_z_score()}
        )
        .withColumns(
            {"finding": finding, "score": F.greatest(F.abs(volume_z), F.abs(speed_z))}
        )
    )
    return with_district(scored_df.filter(F.col("score") > threshold), sections).select(
        "radar_id",
        "district",
        _hour_start(),
        "finding",
        "score",
        "passes",
        F.col("expected").alias("expected_passes"),
        "mean_speed",
        "usual_speed",
    )


def _hour_bucket() -> Column:
    return slot("event_time", HOUR).alias("hour")


def _hour_start() -> Column:
    return time_bucket_start(F.col("hour"), HOUR).alias("hour_start")


def _hour_of_week() -> Column:
    return F.pmod("hour", F.lit(HOURS_PER_WEEK)).alias("hour_of_week")


def _fill_missing_hours(counts: DataFrame, location_col: str) -> DataFrame:
    """Zero-fill passes for every location and hour between the first and last observed hour."""
    min_hour, max_hour = (
        F.lit(h).cast("long") for h in counts.agg(F.min("hour"), F.max("hour")).first()
    )
    grid = (
        counts.select(location_col)
        .distinct()
        .withColumn("hour", F.explode(F.sequence(min_hour, max_hour)))
    )
    return grid.join(counts, [location_col, "hour"], "left").fillna(0, ["passes"])


def _fill_service_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill passes for the hours in which a radar was in service and the feed was active.

    Service ends one day after the last verdict preceding a week-long gap, so that camera outages
    are still detected.
    """
    observed_hours = counts.select("hour").distinct()
    active_hours = observed_hours.join(
        _get_long_session_hours(observed_hours, [], DAY, timedelta()),
        "hour",
        "left_semi",
    )
    counts = counts.join(materialise(active_hours), "hour", "left_semi")
    grid = _get_long_session_hours(counts, ["radar_id"], WEEK, DAY).join(
        counts, "hour", "left_semi"
    )
    return grid.join(counts, ["radar_id", "hour"], "left").fillna(0, ["passes"])


def _get_long_session_hours(
    df: DataFrame, keys: list[str], gap: timedelta, padding: timedelta
) -> DataFrame:
    """Sessionise by ``gap`` and list the hours of sessions lasting a day or more.

    The end of each such session is extended by ``padding``.
    """
    sessions_df = sessions(df.select(*keys, _hour_start()), keys, gap, {}, "hour_start")
    hours = F.sequence(
        slot("first_time", HOUR), slot(shift_timestamp("last_time", padding), HOUR)
    )
    long_sessions = sessions_df.filter(
        F.col("last_time") >= shift_timestamp("first_time", DAY - HOUR)
    )
    return long_sessions.select(*keys, F.explode(hours).alias("hour"))


def _fit_weekly_seasonality(
    hourly_df: DataFrame, location_col: str, weight: Column
) -> DataFrame:
    """Estimate the ``expected`` passes per location and ``hour_of_week``."""
    hour_start = _hour_start()
    hour_category = F.when(utc_weekday(hour_start) > 5, 24).otherwise(0) + utc_hour(
        hour_start
    )
    weighted_counts = hourly_df.groupBy(
        location_col, _hour_of_week(), hour_category.alias("kind")
    ).agg(
        F.sum(weight * F.col("passes")).alias("seen"), F.sum(weight).alias("exposure")
    )
    # The citywide profile pools each hour of the day, separately for weekdays and weekends.
    city_rates = weighted_counts.groupBy("kind").agg(
        F.try_divide(F.sum("seen"), F.sum("exposure")).alias("rate")
    )
    location_window = Window.partitionBy(location_col)
    baseline_passes = F.col("rate") * F.col("exposure")
    level = F.try_divide(
        F.sum("seen").over(location_window),
        F.sum(baseline_passes).over(location_window),
    )
    correction = (F.col("seen") + _PRIOR_PASSES) / (
        F.col("level") * baseline_passes + _PRIOR_PASSES
    )
    expected = F.col("level") * F.col("rate") * correction
    return (
        join_null_safe(weighted_counts, city_rates, ["kind"])
        .withColumn("level", level)
        .select(location_col, "hour_of_week", expected.alias("expected"))
    )


def _aggregate_hourly_speeds(history: DataFrame) -> DataFrame:
    """Aggregate pass counts and speed deviation from the radar's median, per radar and hour."""
    speed = F.col("speed")
    verdicts = deduplicate_verdicts(
        history, "radar_id", _hour_bucket(), finite_or_null("avg_speed").alias("speed")
    )
    # These quantiles lie one standard deviation apart in a normal distribution.
    quantiles = F.percentile_approx(speed, [0.16, 0.5, 0.84])
    speed_stats = verdicts.groupBy("radar_id").agg(
        quantiles[1].alias("usual_speed"),
        F.greatest((quantiles[2] - quantiles[0]) / 2, F.lit(1.0)).alias("spread"),
    )
    z_score = (speed - F.col("usual_speed")) / F.col("spread")
    deviation = F.when(
        speed.isNotNull(), clamp(z_score, -_MAX_DEVIATION, _MAX_DEVIATION)
    )
    return (
        join_null_safe(verdicts, speed_stats, ["radar_id"])
        .groupBy("radar_id", "hour", "usual_speed")
        .agg(
            pass_count(),
            F.count(speed).alias("measured"),
            F.avg(speed).alias("mean_speed"),
            F.avg(deviation).alias("deviation"),
        )
    )


def _volume_z_score() -> Column:
    """Return the Poisson deviance residual, which is approximately normal even for small counts.

    Add-one smoothing of both counts keeps a few vehicles on an empty road from scoring as a surge.
    """
    passes = F.col("passes") + 1
    expected = F.col("expected") + 1
    deviance = 2 * F.abs(passes * F.log(passes / expected) - (passes - expected))
    dispersion = 1 + expected * _NATURAL_VOLUME_VARIATION**2
    return F.signum(passes - expected) * F.sqrt(deviance / dispersion)


def _speed_z_score() -> Column:
    variance = F.try_divide(F.lit(1), "measured") + _NATURAL_SPEED_VARIATION**2
    return F.col("deviation") / F.sqrt(variance)
