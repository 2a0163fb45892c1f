"""Ticket reports aggregated by location and time."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_hour, utc_week_start, utc_weekday
from kerbline.functions.geo import is_valid_coordinate, to_grid_cell
from kerbline.functions.numbers import is_finite
from kerbline.radar.readings import with_lat_lon
from kerbline.sources.literals import create_literal_df
from kerbline.warehouse.history import (
    deduplicate_verdicts,
    mean_finite_speed,
    pass_count,
    ticket_count,
    ticket_rate,
    with_district,
)

SCENARIO_SCHEMA = "scenario string, limit double"

# Default speed limits to compare, in km/h.
SCENARIOS = (("kmh_30", 30.0), ("kmh_40", 40.0), ("mph_25", 40.2336), ("kmh_50", 50.0))

ZOOM_LEVELS = (10, 100, 1000)


def compute_enforcement_totals(
    history_df: DataFrame, sections_df: DataFrame
) -> DataFrame:
    """Roll up passes, tickets and fined vehicles by radar, district and city, including idle radars."""
    fined_vehicle = F.when(F.col("is_ticketed"), F.col("vehicle_id")).alias(
        "fined_vehicle"
    )
    counts_df = (
        deduplicate_verdicts(history_df, "radar_id", "is_ticketed", fined_vehicle)
        .groupBy("radar_id", "fined_vehicle")
        .agg(pass_count(), ticket_count())
    )
    radars_df = with_district(
        counts_df.unionByName(sections_df.select("radar_id"), allowMissingColumns=True),
        sections_df,
    )
    agg_exprs = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("passes", "tickets")
        ),
        F.count_distinct("fined_vehicle").alias("fined_vehicles"),
    ]
    grouped = radars_df.groupingSets(
        [["district", "radar_id"], ["district"]], "district", "radar_id"
    )
    rollup_level = (
        F.when(F.col("district").isNull(), "city")
        .when(F.col("radar_id").isNull(), "district")
        .otherwise("radar")
    )
    return (
        grouped.agg(*agg_exprs)
        .unionByName(radars_df.agg(*agg_exprs), allowMissingColumns=True)
        .select(rollup_level.alias("rollup_level"), "*", ticket_rate())
    )


def aggregate_by_hour_of_week(
    history_df: DataFrame, sections_df: DataFrame
) -> DataFrame:
    """Aggregate passes, tickets and mean speed by district, UTC weekday and hour."""
    verdicts_df = deduplicate_verdicts(
        history_df, "radar_id", "event_time", "is_ticketed", "avg_speed"
    )
    group_keys = ["district", "day_of_week", "hour_of_day"]
    return (
        with_district(verdicts_df, sections_df)
        .withColumn("day_of_week", utc_weekday("event_time"))
        .withColumn("hour_of_day", utc_hour("event_time"))
        .groupBy(*group_keys)
        .agg(pass_count(), ticket_count(), mean_finite_speed())
        .select(*group_keys, "passes", "tickets", ticket_rate(), "mean_speed")
    )


def compute_weekly_trend(history_df: DataFrame) -> DataFrame:
    """Compute each radar's ticket rate for every week, with previous-week and rolling four-week rates."""
    week_start = utc_week_start("event_time").alias("week_start")
    weekly_counts_df = (
        deduplicate_verdicts(history_df, "radar_id", week_start, "is_ticketed")
        .groupBy("radar_id", "week_start")
        .agg(pass_count(), ticket_count())
    )
    first_week, last_week = (
        F.unix_date(utc_week_start(agg_fn("event_time"))) for agg_fn in (F.min, F.max)
    )
    week_starts = history_df.select(
        F.sequence(first_week, last_week, F.lit(7))
    ).scalar()
    date_spine_df = (
        history_df.select("radar_id")
        .distinct()
        .withColumn("mondays", week_starts)
        .select("radar_id", F.explode("mondays").alias("monday"))
        .select("radar_id", F.date_from_unix_date("monday").alias("week_start"))
    )
    radar_window = Window.partitionBy("radar_id").orderBy("week_start")
    rolling_sums = [
        F.sum(name).over(radar_window.rowsBetween(-3, 0))
        for name in ("tickets", "passes")
    ]
    return (
        date_spine_df.join(weekly_counts_df, ["radar_id", "week_start"], "left")
        .fillna(0)
        .select("*", ticket_rate())
        .withColumn("previous_rate", F.lag("ticket_rate").over(radar_window))
        .withColumn("four_week_rate", F.try_divide(*rolling_sums))
    )


def build_heatmap(
    history_df: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate passes, tickets and mean speed by grid cell at each zoom level (cells per degree)."""
    lat, lon = F.col("lat"), F.col("lon")
    geolocated_df = with_lat_lon(
        history_df.filter(F.size("coordinates") == 2), "coordinates"
    )
    return (
        deduplicate_verdicts(
            geolocated_df.filter(is_valid_coordinate(lat, lon)),
            lat,
            lon,
            "is_ticketed",
            "avg_speed",
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy("cells_per_degree", *to_grid_cell(lat, lon, F.col("cells_per_degree")))
        .agg(pass_count(), ticket_count(), mean_finite_speed())
    )


def evaluate_limit_scenarios(
    history_df: DataFrame, scenarios: Iterable = SCENARIOS
) -> DataFrame:
    """Count the passes and vehicles each radar would fine under each speed limit scenario.

    ``scenarios`` holds literal records matching ``SCENARIO_SCHEMA``. Verdicts are aggregated to one
    row per radar and vehicle with a count per scenario, so more scenarios add columns, not rows.
    """
    scenario_rows = create_literal_df(
        history_df.sparkSession, scenarios, SCENARIO_SCHEMA
    ).collect()
    if not scenario_rows or any(None in scenario for scenario in scenario_rows):
        raise ValueError("give at least one scenario, each with a name and a limit")
    scenario_by_column = {
        f"over_{index}": scenario for index, scenario in enumerate(scenario_rows)
    }
    vehicle_aggs = [
        F.count_if(F.col("avg_speed") > s.limit).alias(n)
        for n, s in scenario_by_column.items()
    ]
    radar_aggs = [
        F.struct(
            F.lit(scenario.scenario).alias("scenario"),
            F.sum(name).alias("tickets"),
            F.count(F.when(F.col(name) > 0, F.col("vehicle_id"))).alias("vehicles"),
        )
        for name, scenario in scenario_by_column.items()
    ]
    finite_speed_df = history_df.filter(is_finite("avg_speed"))
    return (
        deduplicate_verdicts(finite_speed_df, "radar_id", "vehicle_id", "avg_speed")
        .groupBy("radar_id", "vehicle_id")
        .agg(pass_count(), *vehicle_aggs)
        .groupBy("radar_id")
        .agg(F.sum("passes").alias("passes"), F.array(*radar_aggs).alias("outcomes"))
        .select("*", F.inline("outcomes"))
        .select("scenario", "radar_id", "passes", "tickets", "vehicles")
    )
