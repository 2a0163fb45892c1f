"""Tests for table maintenance batch jobs: the data they modify and their idempotency."""

import json
from datetime import date
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kerbline.radar import evidence
from kerbline.radar import queries as radar
from kerbline.radar import sql as radar_sql
from kerbline.radar.jobs import WAREHOUSE_TABLE
from kerbline.radar.passes import Rules, compute_verdicts
from kerbline.radar.photo_files import PHOTO_FILES_TABLE, load_photo_files
from kerbline.radar.readings import load_readings
from kerbline.radar.verdicts import VERDICT_FORMAT, publish_stored_verdicts
from kerbline.sinks.tables import Table, scratch_table
from kerbline.sources.dataset import SCHEMAS, read_table
from kerbline.sources.literals import create_literal_df
from kerbline.vision.glyphs import GlyphRecogniser
from kerbline.warehouse import (
    backfill,
    compaction,
    daily_summary,
    expiry,
    ticket_updates,
)
from kerbline.warehouse import sql as warehouse_sql
from kerbline.warehouse.history import load_history
from tests.support.building import GLYPHS, at, render_image, make_reading
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

SECONDS_PER_DAY = 86400
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


def list_data_files(table) -> set[str]:
    return set(table.read().inputFiles())


def test_backfill_preserves_cross_midnight_passes_and_other_partitions(spark):
    table = scratch_table(spark, "daily", backfill.DAILY_VERDICTS_TABLE)
    parked_over_midnight = [
        make_reading(n, SECONDS_PER_DAY - 14 * n, "parked", 45) for n in range(1000)
    ]
    records = [*parked_over_midnight, make_reading(1000, 0, "early", 45)]
    messages = create_literal_df(spark, records, SCHEMAS["telemetry_messages"])

    def collect_stored_verdicts() -> list:
        return collect_sorted_values(
            table.read(), "pass_date", "readings", "is_ticketed"
        )

    backfill.backfill(messages, table.name, MONDAY, MONDAY)
    monday_files = list_data_files(table)
    backfill.backfill(messages, table.name, TUESDAY, TUESDAY, Rules(limit=50))
    assert collect_stored_verdicts() == [(MONDAY, 1, True), (TUESDAY, 1000, False)]
    assert monday_files < list_data_files(table)
    backfill.backfill(messages.filter("message_id < 1000"), table.name, MONDAY, TUESDAY)
    assert collect_stored_verdicts() == [(TUESDAY, 1000, True)]


def test_compaction_deduplicates_verdicts_and_reduces_file_count(spark, awkward_data):
    history = load_history(spark, awkward_data)
    table = scratch_table(spark, "history", compaction.HISTORY_TABLE)
    table.append(history)
    table.append(history.filter("is_ticketed"))
    files_before = list_data_files(table)
    rows_before = table.read().count()
    report = compaction.compact(spark, table.name)
    expected = list({row["verdict_id"]: row for row in collect_rows(history)}.values())
    totals = report.agg(F.sum("rows_before"), F.sum("rows_after")).first()
    assert totals == (rows_before, len(expected))
    assert_same_rows(collect_rows(table.read()), expected)
    assert (
        len(list_data_files(table))
        == history.select("radar_id").distinct().count()
        < len(files_before)
    )
    rerun_report = compaction.compact(spark, table.name, radars=["R1"])
    assert set(collect_sorted_values(rerun_report, "radar_id")) == {"R1"}
    assert rerun_report.filter("rows_before <> rows_after").isEmpty()


def test_compaction_of_radar_warehouse_table_preserves_null_id_rows(spark):
    table = scratch_table(spark, "verdicts", WAREHOUSE_TABLE)
    batch = [
        {"verdict_id": verdict_id, "radar_id": "R1", "event_time": at(0)}
        for verdict_id in (None, 7)
    ]
    for _ in range(3):
        table.append(create_literal_df(spark, batch, WAREHOUSE_TABLE.schema))
    compaction.compact(spark, table.name)
    assert collect_sorted_values(table.read(), "verdict_id") == [None, None, None, 7]
    assert len(list_data_files(table)) == 1


@pytest.mark.parametrize("stopped_in", ["replace_partitions", "_clear", "append"])
def test_interrupted_expiry_recovers_without_data_loss_or_double_counting(
    spark, monkeypatch, stopped_in
):
    table = scratch_table(spark, "history", compaction.HISTORY_TABLE)
    totals_table = scratch_table(spark, "expired", expiry.EXPIRED_TOTALS_TABLE)
    verdicts = [("R1", 0, False), ("R2", 0, True), ("R2", 0, None), ("R2", 10, False)]
    records = [
        {"radar_id": radar_id, "event_time": at(seconds), "is_ticketed": is_ticketed}
        for radar_id, seconds, is_ticketed in verdicts
    ]
    table.append(create_literal_df(spark, records, SCHEMAS["verdict_history"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, stopped_in, Mock(side_effect=InterruptedError))
        expiry.expire_unticketed_verdicts(spark, table.name, totals_table.name, at(10))
    for _ in range(2):
        expiry.expire_unticketed_verdicts(spark, table.name, totals_table.name, at(11))
    hourly_traffic = expiry.compute_hourly_traffic(table.read(), totals_table.read())
    assert collect_sorted_values(hourly_traffic, "radar_id", "kept", "expired") == [
        ("R1", 0, 1),
        ("R2", 2, 1),
    ]


def test_photo_file_load_is_recursive_and_idempotent(spark, tmp_path):
    (tmp_path / "a=b" / "c").mkdir(parents=True)
    contents = {
        "1.pbm": render_image("ABC-1234"),
        "a=b/c/2.pbm": b"?",
        "3.pbm": b"",
        "notes.txt": b"?",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    manifest = create_literal_df(
        spark, [(n, "R1") for n in range(1, 5)], "photo_id long, radar_id string"
    )
    table = scratch_table(spark, "photo_files", PHOTO_FILES_TABLE)
    for _ in range(2):
        load_photo_files(
            str(tmp_path), manifest, partial(GlyphRecogniser, GLYPHS), table.name
        )
    assert collect_sorted_values(
        table.read(), "photo_id", "status", "license_plate"
    ) == [
        (1, "read", "ABC-1234"),
        (2, "unreadable", None),
        (3, "missing", None),
        (4, "missing", None),
    ]


def test_incremental_load_refreshes_only_affected_summary_partitions(spark):
    verdicts_table = scratch_table(
        spark, "verdicts", daily_summary.LOADED_VERDICTS_TABLE
    )
    summary_table = scratch_table(spark, "summary", daily_summary.SUMMARY_TABLE)

    def load_and_collect_summary(*batch) -> list:
        common_fields = {"radar_id": "R1", "vehicle_id": "a"}
        records = [
            common_fields | dict(verdict_id=n, event_time=at(t), avg_speed=v)
            for n, t, v in batch
        ]
        batch_df = create_literal_df(spark, records, SCHEMAS["verdict_history"])
        daily_summary.apply_incremental_load(
            batch_df, verdicts_table.name, summary_table.name
        )
        return collect_sorted_values(
            summary_table.read(), "verdict_date", "passes", "vehicles", "mean_speed"
        )

    load_and_collect_summary((1, 0, 10), (1, 0, 10), (2, SECONDS_PER_DAY, 20))
    tuesday_files = {
        name for name in list_data_files(summary_table) if str(TUESDAY) in name
    }
    for _ in range(2):
        assert load_and_collect_summary((1, 0, 10), (3, 5, 30)) == [
            (MONDAY, 2, 1, 20),
            (TUESDAY, 1, 1, 20),
        ]
    assert tuesday_files and tuesday_files < list_data_files(summary_table)


@pytest.fixture
def tickets(spark, awkward_data):
    table = scratch_table(spark, "tickets", ticket_updates.TICKETS_TABLE)
    table.append(
        ticket_updates.build_initial_tickets(load_history(spark, awkward_data))
    )
    return table


def test_apply_reviews_ignores_stale_and_duplicate_reviews(
    spark, awkward_data, tickets
):
    reviews = read_table(spark, awkward_data, "plate_reviews")
    for day in (1, 2, 0):
        daily_reviews = reviews.filter(
            F.col("reviewed_at") == at(day * SECONDS_PER_DAY)
        )
        ticket_updates.apply_reviews(daily_reviews, tickets.name)
    files_before_rerun = list_data_files(tickets)
    ticket_updates.apply_reviews(reviews, tickets.name)
    assert list_data_files(tickets) == files_before_rerun
    result = tickets.read().select(
        "verdict_id", "license_plate", "review_status", "review_id"
    )
    assert_matches_sql(result, warehouse_sql.REVIEWED_PLATES, awkward_data)


def test_fill_missing_plates_preserves_existing_plates_and_is_idempotent(
    spark, awkward_data, tickets
):
    def collect_plates() -> set:
        with_plate = tickets.read().dropna(subset="license_plate")
        return set(collect_sorted_values(with_plate, "verdict_id", "license_plate"))

    plates_before = collect_plates()
    detections = read_table(spark, awkward_data, "text_detections")
    ticket_updates.fill_missing_plates(detections, tickets.name)
    assert plates_before < collect_plates()
    files_before_rerun = list_data_files(tickets)
    ticket_updates.fill_missing_plates(detections, tickets.name)
    assert list_data_files(tickets) == files_before_rerun


def test_archive_contains_photo_for_each_ticket(spark, any_data):
    archived = radar.archive_evidence(spark, any_data)
    assert_matches_sql(archived, radar_sql.ARCHIVED_PHOTOS, any_data, ["archive_url"])


def test_fine_notifications_include_plate_and_archive_url(spark, any_data):
    fines = radar.fine_notifications(spark, any_data)
    assert_matches_sql(fines, radar_sql.NOTIFIED_FINES, any_data, ["archive_url"])


def test_archiving_is_idempotent_and_urls_resolve_to_photos(
    spark, awkward_data, tmp_path
):
    archive_path = str(tmp_path / "archive")
    topic_path = str(tmp_path / "fines")
    verdicts = compute_verdicts(load_readings(spark, awkward_data))
    photos = read_table(spark, awkward_data, "vehicle_photos")
    evidence.archive_evidence(
        verdicts.filter("radar_id <> 'R1'"), photos, archive_path, topic_path
    )
    evidence.archive_evidence(verdicts, photos, archive_path, topic_path)
    archived = evidence.read_archive(spark, archive_path)
    expected_sql = f"SELECT photo_id FROM ({radar_sql.ARCHIVED_PHOTOS})"
    assert_matches_sql(archived.select("photo_id"), expected_sql, awkward_data)
    notifications = map(
        json.loads, collect_sorted_values(spark.read.parquet(topic_path), "payload")
    )
    assert sorted(
        fine["archive_url"] for fine in notifications
    ) == collect_sorted_values(archived, "archive_url")
    for row in {row["radar_id"]: row for row in collect_rows(archived)}.values():
        assert evidence.fetch_photo(spark, row["archive_url"]) == row["image_bytes"]


def test_published_history_is_standard_json_with_every_field(spark, any_data):
    def reject_non_finite(constant):
        raise AssertionError(f"{constant} is not JSON")

    result = radar.publish_verdicts(spark, any_data)
    assert_matches_sql(result, radar_sql.REPUBLISHED_HISTORY, any_data, ["message"])
    coordinates_by_verdict_id = {
        row["verdict_id"]: row["coordinates"]
        for row in collect_rows(load_history(spark, any_data))
    }
    for row in collect_rows(result):
        payload = json.loads(row["message"], parse_constant=reject_non_finite)
        assert list(payload) == [field.name for field in VERDICT_FORMAT.fields]
        assert payload["is_Ticketed"] == (row["route"] == "fined_vehicles")
        coordinates_json = json.dumps(coordinates_by_verdict_id[row["verdict_id"]])
        assert payload["coordinates"] == json.loads(
            coordinates_json, parse_constant=lambda _: None
        )


def test_publishing_a_batch_is_idempotent(spark, awkward_data, tmp_path):
    history = load_history(spark, awkward_data)
    for _ in range(2):
        publish_stored_verdicts(history, str(tmp_path), "march")
    expected_ids = collect_sorted_values(
        history.dropna(subset="is_ticketed"), "verdict_id"
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path)), "message_id"
    ) == sorted(set(expected_ids))
