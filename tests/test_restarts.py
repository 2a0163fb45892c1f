"""Test that every streaming job produces the same result after restarts and replays."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY, HOUR
from kerbline.ingest import sql as ingest_sql
from kerbline.ingest.jobs import run_stream_to_table
from kerbline.monitoring import (
    congestion,
    dashboard,
    positions,
    repeat_tickets,
    silence,
)
from kerbline.monitoring import sql as monitoring_sql
from kerbline.radar import jobs
from kerbline.radar import sql as radar_sql
from kerbline.radar.evidence import PlateSource, read_archive
from kerbline.sensors import late_data, totals
from kerbline.sensors import sql as sensors_sql
from kerbline.sinks.tables import TableLayout, scratch_table
from kerbline.sinks.upserts import KeyedLayout, scratch_keyed_table
from kerbline.sources.dataset import read_table, table_path
from kerbline.vision.glyphs import build_glyph_model_loader
from kerbline.warehouse import sql as warehouse_sql
from kerbline.warehouse import topic_loader, versions
from kerbline.warehouse.history import load_history
from tests.support.building import at
from tests.support.comparing import assert_matches_sql, collect_sorted_values
from tests.support.streams import run_with_restarts, settings_in

TELEMETRY = "telemetry_messages"
TEMPERATURES = "temperature_messages"
VERDICTS = "verdict_messages"


@pytest.fixture
def interrupted(spark, awkward_data, tmp_path):
    """Return a helper that runs a job in three stages, restarting it between them.

    The job is called as ``job(spark, *topics, *outputs, settings, **options)``.
    """

    def run(
        job, topics, *outputs, lateness=3 * HOUR, quarantine=None, salts=1, **options
    ):
        paths = [table_path(str(tmp_path), topic) for topic in topics]
        run_with_restarts(
            lambda settings: job(spark, *paths, *outputs, settings, **options),
            settings_in(
                tmp_path,
                lateness=lateness,
                quarantine=quarantine,
                redelivery_salts=salts,
            ),
            awkward_data,
            tmp_path,
            topics,
        )

    return run


@pytest.mark.parametrize(
    ("job", "topics", "layout", "sql", "ignoring"),
    [
        (
            jobs.run_vehicle_passes,
            [TELEMETRY],
            jobs.PASSES_TABLE,
            radar_sql.PASSES_WITH_SPEEDS,
            [],
        ),
        (
            totals.run_temperature_totals,
            [TEMPERATURES],
            totals.TOTALS_TABLE,
            sensors_sql.FIXED_TOTALS,
            [],
        ),
        (
            totals.run_road_conditions,
            [TELEMETRY, TEMPERATURES],
            totals.CONDITIONS_TABLE,
            sensors_sql.ROAD_CONDITIONS,
            [],
        ),
        (
            congestion.run_congestion_watch,
            [TELEMETRY],
            congestion.EPISODES_TABLE,
            monitoring_sql.CONGESTION_EPISODES,
            [],
        ),
        (
            positions.run_position_tracking,
            [TELEMETRY],
            positions.POSITIONS_TABLE,
            monitoring_sql.LATEST_POSITIONS,
            ["message_id", "speed_sum", "shard"],
        ),
        (
            silence.run_silence_alerts,
            [TELEMETRY],
            silence.SILENCE_ALERTS_TABLE,
            monitoring_sql.SILENCES,
            ["change", "status"],
        ),
        (
            repeat_tickets.run_repeat_ticket_alerts,
            [VERDICTS],
            repeat_tickets.TICKET_ALERTS_TABLE,
            monitoring_sql.REPEAT_TICKET_ALERTS,
            [],
        ),
    ],
    ids=[
        "passes",
        "totals",
        "conditions",
        "congestion",
        "positions",
        "silence",
        "alerts",
    ],
)
def test_single_table_jobs(
    spark, awkward_data, interrupted, job, topics, layout, sql, ignoring
):
    create_table = (
        scratch_keyed_table if isinstance(layout, KeyedLayout) else scratch_table
    )
    table = create_table(spark, "results", layout)
    interrupted(job, topics, table.name)
    assert_matches_sql(table.read(), sql, awkward_data, ignoring)


def test_lands_valid_readings_and_quarantines_invalid(
    spark, awkward_data, interrupted, tmp_path
):
    table = scratch_table(spark, "readings", jobs.READINGS_TABLE)
    quarantine = str(tmp_path / "bad")
    interrupted(
        jobs.run_decode_telemetry, [TELEMETRY], table.name, quarantine=quarantine
    )
    assert_matches_sql(table.read(), radar_sql.LANDED_READINGS, awkward_data)
    assert_quarantined(spark, quarantine, awkward_data)


@pytest.fixture
def model(spark, awkward_data):
    return build_glyph_model_loader(read_table(spark, awkward_data, "glyph_model"))


def test_fines_are_published_and_archived_once(
    spark, awkward_data, interrupted, model, tmp_path
):
    topic = str(tmp_path / "fines")
    archive = str(tmp_path / "archive")

    def run_job(spark, telemetry, photos, settings):
        plate_source = PlateSource(photos, model)
        jobs.run_fine_notifications(
            spark, telemetry, topic, plate_source, archive, settings
        )

    interrupted(run_job, [TELEMETRY, "vehicle_photos"])
    payload_schema = "photo_id bigint, license_plate string, archive_url string"
    parsed_fine = F.from_json(F.col("payload").cast("string"), payload_schema)
    fines = spark.read.parquet(topic).select(
        "pass_start", F.inline(F.array(parsed_fine))
    )
    archived_df = read_archive(spark, archive).selectExpr(
        "archive_url", "sha2(image_bytes, 256) sha256"
    )
    expected_sql = f"SELECT pass_start, photo_id, license_plate, sha256 FROM ({radar_sql.NOTIFIED_FINES})"
    assert_matches_sql(
        fines.join(archived_df, "archive_url", "left"),
        expected_sql,
        awkward_data,
        ["archive_url"],
    )


def test_loads_radar_verdicts_into_warehouse(
    spark, awkward_data, interrupted, model, tmp_path
):
    table = scratch_table(spark, "verdicts", jobs.WAREHOUSE_TABLE)
    quarantine = str(tmp_path / "bad")

    def run_job(spark, telemetry, photos, settings):
        jobs.run_radar_to_warehouse(
            spark, telemetry, table.name, PlateSource(photos, model), settings
        )

    interrupted(run_job, [TELEMETRY, "vehicle_photos"], quarantine=quarantine)
    new_rows_sql = f"FROM ({radar_sql.WAREHOUSE_AFTER_RADAR}) WHERE verdict_id IS NULL"
    assert_matches_sql(table.read(), new_rows_sql, awkward_data)
    assert_quarantined(spark, quarantine, awkward_data)


def test_outcome_counters_match_output_row_counts(
    spark, awkward_data, interrupted, tmp_path
):
    counters = scratch_table(spark, "counters", jobs.COUNTERS_TABLE)
    output = str(tmp_path / "out")
    interrupted(jobs.run_outcome_routing, [TELEMETRY], output, counters.name)
    totals_df = jobs.get_outcome_totals(counters.read())
    assert_matches_sql(totals_df, radar_sql.OUTCOME_COUNTS, awkward_data)
    for outcome, pass_count in totals_df.collect():
        assert spark.read.parquet(f"{output}/{outcome}").count() == pass_count


def test_joins_tickets_with_photos(spark, awkward_data, interrupted):
    table = scratch_table(spark, "matched", jobs.TICKET_PHOTOS_TABLE)
    interrupted(jobs.run_photo_matching, [TELEMETRY, "vehicle_photos"], table.name)
    result = table.read().withColumn("byte_count", F.length("image_bytes"))
    assert_matches_sql(
        result, radar_sql.TICKETS_WITH_TIMELY_PHOTOS, awkward_data, ["image_bytes"]
    )


@pytest.mark.parametrize("salts", [1, 4])
def test_streams_names_to_table(spark, awkward_data, interrupted, salts):
    table = scratch_table(spark, "names", TableLayout("nombre string"))
    interrupted(
        run_stream_to_table, ["name_messages"], table.name, "nombre string", salts=salts
    )
    assert_matches_sql(table.read(), ingest_sql.NAMES, awkward_data)


def test_sliding_totals_per_sensor(spark, awkward_data, interrupted):
    table = scratch_table(spark, "totals", totals.SENSOR_TOTALS_TABLE)
    options = {
        "size": totals.SLIDING_WINDOW_SIZE,
        "period": totals.SLIDING_WINDOW_PERIOD,
        "per_sensor": True,
    }
    interrupted(totals.run_temperature_totals, [TEMPERATURES], table.name, **options)
    assert_matches_sql(
        table.read(), sensors_sql.SENSOR_SLIDING_TOTALS, awkward_data, ["window_end"]
    )


def test_closes_windows_by_arrival_time(spark, awkward_data, interrupted):
    totals_table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    dropped_table = scratch_table(spark, "dropped", late_data.DROPPED_TABLE)
    table_names = (totals_table.name, dropped_table.name)
    interrupted(
        late_data.run_closing_totals, [TEMPERATURES], *table_names, lateness=timedelta()
    )
    assert (
        totals_table.read()
        .groupBy("window_start")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    result = late_data.summarize_kept_and_dropped(
        totals_table.read(), dropped_table.read()
    )
    assert_matches_sql(result, sensors_sql.KEPT_AND_DROPPED, awkward_data)


def test_dashboard_with_reissued_verdicts(spark, awkward_data, interrupted):
    verdicts_table = scratch_table(spark, "standing", dashboard.CURRENT_VERDICTS_TABLE)
    dashboard_table = scratch_keyed_table(spark, "dashboard", dashboard.DASHBOARD_TABLE)
    interrupted(
        dashboard.run_dashboard,
        [VERDICTS],
        verdicts_table.name,
        dashboard_table.name,
        page=DAY,
    )
    result = dashboard_table.read().drop("revised_at", "page")
    assert_matches_sql(result, monitoring_sql.DASHBOARD_WINDOWS, awkward_data)


def test_upserts_verdicts_into_history(spark, awkward_data, interrupted):
    table = scratch_keyed_table(spark, "verdicts", topic_loader.CURRENT_VERDICTS_TABLE)
    table.upsert(topic_loader.build_initial_verdicts(load_history(spark, awkward_data)))
    interrupted(topic_loader.run_verdict_loader, [VERDICTS], table.name)
    metadata_cols = ["arrival_time", "message_id", "verdict_date"]
    assert_matches_sql(
        table.read(), warehouse_sql.CURRENT_VERDICTS, awkward_data, metadata_cols
    )


def test_tracks_verdict_versions(spark, awkward_data, interrupted):
    layouts = versions.CHANGE_LOG_TABLE, versions.VERSIONS_TABLE
    table_names = [scratch_table(spark, "versions", layout).name for layout in layouts]
    store = versions.VerdictVersions(spark, *table_names)
    history = topic_loader.build_initial_verdicts(load_history(spark, awkward_data))
    store.record(history, "history")
    interrupted(versions.run_version_tracking, [VERDICTS], *table_names)
    assert_matches_sql(store.read(), warehouse_sql.VERDICT_VERSIONS, awkward_data)
    assert (
        collect_sorted_values(store.standing_at(at(-(10**9))), "version")
        == [1] * history.count()
    )
    current_sql = f"FROM ({warehouse_sql.VERDICT_VERSIONS}) WHERE valid_to IS NULL"
    assert_matches_sql(store.standing_at(at(10**9)), current_sql, awkward_data)


def assert_quarantined(spark, quarantine_path: str, data_dir: str) -> None:
    payload_size = F.coalesce(F.length("payload"), F.lit(0)).alias("payload_bytes")
    quarantined_df = spark.read.parquet(quarantine_path).select(
        "message_id", "radar_id", "reason", payload_size
    )
    assert_matches_sql(quarantined_df, radar_sql.INVALID_TELEMETRY, data_dir)
