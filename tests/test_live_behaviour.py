"""Tests for the incremental output of the streaming jobs. All messages are synthetic."""

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.functions.clock import SECOND
from kerbline.ingest.jobs import run_stream_to_table
from kerbline.monitoring import positions, silence
from kerbline.radar import jobs
from kerbline.radar.evidence import PlateSource, fetch_photo
from kerbline.radar.low_latency import run_low_latency_radar
from kerbline.radar.passes import Rules
from kerbline.sensors import late_data, totals
from kerbline.session import scoped_settings
from kerbline.sinks.tables import TableError, TableLayout, scratch_table
from kerbline.sinks.upserts import scratch_keyed_table
from kerbline.streaming.event_clock import EventClock
from kerbline.streaming.settings import RunMode, StateStore, build_replay_settings
from kerbline.vision.glyphs import GlyphRecogniser
from kerbline.warehouse import topic_loader
from tests.support.building import (
    GLYPHS,
    START,
    at,
    append_table_file,
    render_image,
    message,
    photo,
    make_reading,
)
from tests.support.comparing import collect_sorted_values
from tests.support.streams import settings_in


@pytest.fixture
def send(tmp_path):
    return lambda *rows, table="telemetry_messages": append_table_file(
        tmp_path, table, list(rows)
    )


@pytest.fixture
def eager(tmp_path):
    return settings_in(tmp_path, lateness=timedelta())


@pytest.fixture
def plates(spark, send):
    photos_path = send(
        photo(1, 1, "fast", render_image("TAXI", "ABC-1234")),
        photo(2, 1, "edge", render_image("XYZ-9999")),
        table="vehicle_photos",
    )
    return PlateSource(photos_path, partial(GlyphRecogniser, GLYPHS))


def read_published_payloads(spark, topic) -> list[dict]:
    payloads = collect_sorted_values(
        spark.read.schema("payload binary").parquet(str(topic)), "payload"
    )
    return [json.loads(payload) for payload in payloads]


def make_temperature_message(
    message_id: int, event_seconds: float, arrival_seconds: float
) -> dict:
    return message(
        message_id,
        event_seconds,
        {"temp": 2**message_id},
        arrival_seconds - event_seconds,
    )


def test_radars_share_topic_and_only_tickets_include_evidence(
    spark, send, plates, tmp_path
):
    telemetry = send(
        make_reading(1, 2, "fast", 70),
        make_reading(2, 0, "fast", 30),
        make_reading(3, 0, "edge", 39),
        make_reading(4, 0, "edge", 41),
        make_reading(5, 0, "other", 35, radar="R2"),
    )
    topic = tmp_path / "verdicts"
    jobs_by_radar = {}
    for radar_id, rules in {"R1": Rules(), "R2": Rules(limit=30)}.items():
        settings = settings_in(tmp_path / radar_id, mode=RunMode.DRAIN)
        jobs_by_radar[radar_id] = jobs.run_speed_radar(
            spark, telemetry, str(topic), plates, settings, radar_id, rules
        )
    fields = "radar_id vehicle_id avg_speed coordinates is_Ticketed license_plate image_url".split()
    assert read_published_payloads(spark, topic) == [
        dict(zip(fields, ("R1", "edge", 40, [4, 0], False, None, None))),
        dict(zip(fields, ("R1", "fast", 50, [1, 0], True, "ABC-1234", "photos/1"))),
        dict(zip(fields, ("R2", "other", 35, [5, 0], True, None, None))),
    ]
    metrics = jobs_by_radar["R1"].query.lastProgress.observedMetrics["outcomes"]
    assert metrics.asDict() == {"fined_vehicles": 1, "non_fined_vehicles": 1}


def test_low_latency_radar_publishes_immediately_and_drops_late_readings(
    spark, send, plates, tmp_path
):
    telemetry = send(make_reading(1, 0, "fast", 70), make_reading(2, 20, "next", 30))
    topic = tmp_path / "verdicts"
    settings = settings_in(tmp_path, mode=RunMode.LIVE)
    job = run_low_latency_radar(spark, telemetry, str(topic), plates, settings)

    def process_and_get_speeds() -> list:
        job.query.processAllAvailable()
        return [
            (verdict["vehicle_id"], verdict["avg_speed"])
            for verdict in read_published_payloads(spark, topic)
        ]

    try:
        assert process_and_get_speeds() == [("fast", 70)]
        send(make_reading(3, 10, "fast", 0, delay=12), make_reading(4, 21, "next", 32))
        assert process_and_get_speeds() == [("fast", 70)]
        job.clock.advance(at(36))
        assert process_and_get_speeds() == [("fast", 70), ("next", 31)]
    finally:
        job.stop()


def test_emits_complete_pass_only_after_session_closes(spark, send, eager):
    table = scratch_table(spark, "passes", jobs.PASSES_TABLE)
    telemetry = send(make_reading(1, 0, "a", 10), make_reading(2, 14, "a", 20))
    jobs.run_vehicle_passes(spark, telemetry, table.name, eager)
    assert table.read().isEmpty()
    send(
        make_reading(3, 28.999999, "a", 30),
        make_reading(4, 43.999999, "a", 40),
        make_reading(5, 44, "b", 1),
    )
    jobs.run_vehicle_passes(spark, telemetry, table.name, eager)
    assert collect_sorted_values(table.read(), "speeds") == [[10, 20, 30]]


def test_future_timestamp_is_quarantined_without_advancing_watermark(
    spark, send, eager, tmp_path
):
    table = scratch_table(spark, "passes", jobs.PASSES_TABLE)
    settings = replace(eager, quarantine=str(tmp_path / "invalid"))
    telemetry = send(
        make_reading(1, 0, "a", 10), make_reading(2, 10**9, "b", 10, delay=-(10**9))
    )
    send(make_reading(3, -START.timestamp(), "c", 10))
    jobs.run_vehicle_passes(spark, telemetry, table.name, settings)
    assert collect_sorted_values(table.read(), "vehicle_id") == ["c"]
    quarantined_df = spark.read.parquet(settings.quarantine)
    assert collect_sorted_values(quarantined_df, "message_id", "reason") == [
        (2, "clock_ahead")
    ]


def test_aggregates_events_at_and_before_unix_epoch(spark, send):
    table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    epoch = -START.timestamp()
    event_times = [0, epoch, epoch - 0.5, epoch - 10**9]
    topic = send(
        *(make_temperature_message(n, t, 0) for n, t in enumerate(event_times)),
        table="temperature_messages",
    )
    totals.run_temperature_totals(
        spark, topic, table.name, build_replay_settings(spark), 7 * SECOND
    )
    batch_df = totals.compute_window_totals(
        totals.parse_temperatures(spark.read.parquet(topic)), 7 * SECOND
    )
    streamed_rows = collect_sorted_values(table.read(), "window_start", "total")
    assert (
        streamed_rows == collect_sorted_values(batch_df, "window_start", "total")
        and len(streamed_rows) == 4
    )


def test_each_message_is_aggregated_or_recorded_as_late_exactly_once(
    spark, send, eager
):
    table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    batches = [[(0, 20)], [(1, 19), (2, 20), (3, 20.001)], [(1, 19), (4, 30)]]
    for batch, mode in zip(
        batches, [RunMode.CATCH_UP, RunMode.CATCH_UP, RunMode.DRAIN]
    ):
        topic = send(
            *(make_temperature_message(*m, 30) for m in batch),
            table="temperature_messages",
        )
        job = totals.run_temperature_totals(
            spark, topic, table.name, replace(eager, mode=mode)
        )
    assert collect_sorted_values(table.read(), "total") == [1 + 8, 16]
    late_rows = collect_sorted_values(
        spark.read.parquet(job.set_aside.path), "payload", "reason"
    )
    assert late_rows == [(b'{"temp":2}', "late"), (b'{"temp":4}', "late")]


def test_multi_file_replay_evicts_state_and_keeps_late_rows(spark, send):
    table = scratch_table(spark, "passes", jobs.PASSES_TABLE)
    for file_index in range(12):
        message_ids = range(200 * file_index, 200 * (file_index + 1))
        late_reading = make_reading(
            -1 - file_index, 200 * file_index - 50, "straggler", 1, delay=250
        )
        telemetry = send(
            *(make_reading(n, n, f"v{n // 10}", 30) for n in message_ids), late_reading
        )
    settings = replace(
        build_replay_settings(spark),
        bytes_per_batch=1,
        state_store=StateStore.HEAP,
        state_partitions=2,
    )
    job = jobs.run_vehicle_passes(spark, telemetry, table.name, settings)
    assert collect_sorted_values(table.read(), "readings") == [1] * 12 + [10] * 240
    state_operators = job.query.recentProgress[0].stateOperators
    assert job.query.lastProgress.batchId > 12
    assert 0 < sum(op.numRowsTotal for op in state_operators) < 2412 / 5


def test_late_reading_is_included_while_pass_is_open(spark, send, plates, tmp_path):
    telemetry = send(
        make_reading(1, 0, "fast", 45),
        make_reading(2, 1, "fast", 5, delay=20),
        make_reading(3, 10, "fast", 45),
        make_reading(4, 20, "fast", 45),
        make_reading(5, 2, "fast", 999, delay=60),
        make_reading(6, 0, "unseen", 90),
    )
    send(
        photo(3, 1, "unseen", render_image("XYZ-9999"), delay=15),
        table="vehicle_photos",
    )
    topic = tmp_path / "verdicts"
    settings = build_replay_settings(spark)
    run_low_latency_radar(spark, telemetry, str(topic), plates, settings)
    verdicts = [
        (v["avg_speed"], v["is_Ticketed"], v["image_url"])
        for v in read_published_payloads(spark, topic)
    ]
    assert verdicts == [(35, False, None), (90, True, None)]
    dropped_df = spark.read.parquet(f"{settings.checkpoint}/dropped")
    assert collect_sorted_values(
        dropped_df, "vehicle_id", "first_time", "readings"
    ) == [("fast", at(2), 1)]


def test_corrected_verdict_is_upserted_into_warehouse(
    spark, send, plates, eager, tmp_path
):
    table = scratch_keyed_table(spark, "verdicts", topic_loader.CURRENT_VERDICTS_TABLE)
    telemetry = send(
        make_reading(1, 0, "a", 45),
        make_reading(2, 1, "a", 0, delay=99),
        make_reading(3, 2, "a", 45),
    )
    topic = str(tmp_path / "verdicts")
    for run_job, expected_verdict in [
        (run_low_latency_radar, (45, True)),
        (jobs.run_speed_radar, (30, False)),
    ]:
        run_job(spark, telemetry, topic, plates, build_replay_settings(spark))
        topic_loader.run_verdict_loader(spark, topic, table.name, eager)
        assert collect_sorted_values(table.read(), "avg_speed", "is_ticketed") == [
            expected_verdict
        ]


def test_fine_waits_for_late_image_file_and_includes_archive_url(
    spark, send, plates, tmp_path
):
    image_bytes = render_image("LAT-0001")
    image_dir = tmp_path / "images"
    topic = tmp_path / "fines"
    (image_dir / "march").mkdir(parents=True)
    plates = replace(plates, image_folder=str(image_dir))
    archive_path = str(tmp_path / "archive")
    settings = settings_in(tmp_path, lateness=600 * SECOND)
    telemetry = send(make_reading(1, 0, "late", 70), make_reading(2, 700, "next", 10))
    jobs.run_fine_notifications(
        spark, telemetry, str(topic), plates, archive_path, settings
    )
    assert not topic.exists()
    for relative_path in ("3.pbm", "march/3.pbm"):
        (image_dir / relative_path).write_bytes(image_bytes)
    send(photo(3, 1, "late", None, delay=800), table="vehicle_photos")
    drain_settings = replace(settings, mode=RunMode.DRAIN)
    jobs.run_fine_notifications(
        spark, telemetry, str(topic), plates, archive_path, drain_settings
    )
    (fine,) = read_published_payloads(spark, topic)
    assert fine["license_plate"] == "LAT-0001"
    assert fetch_photo(spark, fine["archive_url"]) == image_bytes


def test_upsert_preserves_existing_files_and_compaction_preserves_rows(
    spark, send, eager
):
    table = scratch_keyed_table(spark, "positions", positions.POSITIONS_TABLE)

    def upsert_and_list_files(*messages) -> set:
        positions.run_position_tracking(spark, send(*messages), table.name, eager)
        return set(table.read().inputFiles())

    files_before = upsert_and_list_files(
        *(make_reading(n, 0, f"v{n}", 10) for n in range(200))
    )
    files_after = upsert_and_list_files(make_reading(200, 1, "v0", 30))
    assert files_before < files_after and len(files_after - files_before) == 1
    current_rows = collect_sorted_values(table.read(), "vehicle_id", "lat", "avg_speed")
    assert current_rows[0] == ("v0", 200, 20)
    table.compact()
    assert (
        collect_sorted_values(table.read(), "vehicle_id", "lat", "avg_speed")
        == current_rows
    )
    assert spark.table(table.name).count() == 200


def test_console_only_output_prints_all_totals(spark, send, capsys):
    topic = send(
        *(make_temperature_message(n, 10 * n, 999) for n in range(30)),
        table="temperature_messages",
    )
    totals.run_temperature_totals(spark, topic, None, build_replay_settings(spark))
    lines = capsys.readouterr().out.splitlines()[2:]
    assert sorted(int(line.split("\t")[2]) for line in lines) == [
        2**n for n in range(30)
    ]


def test_parses_dates_timestamps_and_decimals_and_quarantines_invalid_rows(spark, send):
    schema = "born date, seen timestamp, fee decimal(4,2), marks array<double>"
    valid_payload = {
        "born": "1999-12-31",
        "seen": "2025-03-10T01:00:01+01:00",
        "fee": 1.005,
        "marks": [None],
    }
    invalid_values = {
        "born": "1999-02-30",
        "seen": "2025-03-10",
        "fee": 99.995,
        "marks": [1, "NaN"],
    }
    payloads = [
        valid_payload,
        {"seen": "2025-03-10 00:00:02", "fee": None},
        valid_payload | {"fee": "1.00"},
    ]
    payloads += [
        valid_payload | {name: value} for name, value in invalid_values.items()
    ]
    topic = send(*(message(n, 0, payload) for n, payload in enumerate(payloads)))
    table = scratch_table(spark, "typed", TableLayout(schema))
    settings = build_replay_settings(spark, quarantine=True)
    run_stream_to_table(spark, topic, table.name, schema, settings, allow_nulls=True)
    assert collect_sorted_values(table.read(), "seen", "born", "fee", "marks") == [
        (at(1), date(1999, 12, 31), Decimal("1.01"), [None]),
        (at(2), None, None, None),
    ]
    reasons = collect_sorted_values(spark.read.parquet(settings.quarantine), "reason")
    assert reasons == ["bad_born", "bad_fee", "bad_fee", "bad_marks", "bad_seen"]


def test_salting_deduplicates_hot_key_in_parallel(spark, send, tmp_path):
    table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    for _ in range(4):
        topic = send(
            *[make_temperature_message(3, 0, 0)] * 100, table="temperature_messages"
        )
    settings = settings_in(tmp_path, mode=RunMode.DRAIN, redelivery_salts=4)
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        job = totals.run_temperature_totals(spark, topic, table.name, settings)
    assert collect_sorted_values(table.read(), "total", "readings") == [(8, 1)]
    state_operators = job.query.recentProgress[0].stateOperators
    assert sorted(
        op.numRowsUpdated for op in state_operators if op.operatorName == "dedupe"
    ) == [1, 4]


def test_rate_limited_drain_processes_all_rows_and_prevents_restart(
    spark, send, tmp_path, capsys
):
    table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    for message_id, seconds in enumerate([25, 1, 2]):
        topic = send(
            make_temperature_message(message_id, seconds, 30),
            table="temperature_messages",
        )
    settings = settings_in(tmp_path, mode=RunMode.DRAIN, files_per_batch=1)
    totals.run_temperature_totals(spark, topic, table.name, settings)
    assert collect_sorted_values(table.read(), "window_start", "total") == [
        (at(0), 6),
        (at(20), 1),
    ]
    assert "window_start" in capsys.readouterr().out
    with pytest.raises(RuntimeError, match="drained"):
        totals.run_temperature_totals(
            spark, topic, table.name, replace(settings, mode=RunMode.LIVE)
        )


def test_ticket_join_waits_for_photo_stream_watermark(spark, send, eager):
    table = scratch_table(spark, "matched", jobs.TICKET_PHOTOS_TABLE)
    telemetry = send(
        make_reading(1, 0, "a", 70),
        make_reading(2, 0, "b", 70),
        make_reading(3, 9000, "c", 1),
    )
    photos_path = send(
        photo(1, 0, "someone else", b"x", delay=615), table="vehicle_photos"
    )
    jobs.run_photo_matching(spark, telemetry, photos_path, table.name, eager)
    assert table.read().isEmpty()
    on_time_photo = photo(2, 0, "a", b"A", delay=615)
    late_photo = photo(3, 0, "b", b"B", delay=616)
    send(on_time_photo, late_photo, table="vehicle_photos")
    # After a restart, Spark advances the watermark only once both streams have received new data.
    send(make_reading(4, 9001, "c", 1))
    jobs.run_photo_matching(spark, telemetry, photos_path, table.name, eager)
    assert collect_sorted_values(table.read(), "vehicle_id", "image_bytes") == [
        ("a", b"A"),
        ("b", None),
    ]


def test_silence_alert_opens_as_event_time_advances_and_closes_when_radar_resumes(
    spark, send, eager
):
    table = scratch_keyed_table(spark, "silences", silence.SILENCE_ALERTS_TABLE)

    def process_and_get_alerts(*messages) -> list:
        silence.run_silence_alerts(spark, send(*messages), table.name, eager)
        return collect_sorted_values(
            table.read(), "radar_id", "silent_since", "resumed_at"
        )

    assert (
        process_and_get_alerts(
            make_reading(1, 0, "a", 1), make_reading(2, 1799, "a", 1, "R2")
        )
        == []
    )
    assert process_and_get_alerts(make_reading(3, 1800, "a", 1, "R2")) == [
        ("R1", at(0), None)
    ]
    assert process_and_get_alerts(message(4, 2000, b"ping", radar_id="R1")) == [
        ("R1", at(0), at(2000))
    ]
    assert process_and_get_alerts(make_reading(5, 1000, "a", 1, delay=5000)) == []
    EventClock(spark, eager.checkpoint).advance(at(3600))
    assert process_and_get_alerts() == [("R2", at(1800), None)]


def test_windows_accept_data_within_allowed_lateness_and_never_reopen(
    spark, send, eager
):
    totals_table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    dropped_table = scratch_table(spark, "dropped", late_data.DROPPED_TABLE)
    settings = replace(eager, lateness=5 * SECOND)

    def process_and_get_totals(*messages) -> list:
        topic = send(*messages, table="temperature_messages")
        late_data.run_closing_totals(
            spark, topic, totals_table.name, dropped_table.name, settings
        )
        return collect_sorted_values(totals_table.read(), "window_start", "total")

    assert (
        process_and_get_totals(
            make_temperature_message(0, 14, 14),
            make_temperature_message(1, 1, 15),
            make_temperature_message(2, 15, 16),
        )
        == []
    )
    assert process_and_get_totals(
        make_temperature_message(3, 2, 16), make_temperature_message(4, 3, 17)
    ) == [(at(0), 2 + 8)]
    assert process_and_get_totals(make_temperature_message(5, 4, 4)) == [(at(0), 2 + 8)]
    assert collect_sorted_values(dropped_table.read(), "message_id") == [4, 5]


def test_strict_jobs_fail_on_invalid_message_and_write_nothing(spark, send, tmp_path):
    names_table = scratch_table(spark, "names", TableLayout("nombre string"))
    totals_table = scratch_table(spark, "totals", totals.TOTALS_TABLE)
    topic = send(message(1, 0, {"nombre": "Ana", "temp": 1}), message(2, 0, {}))
    make_strict_settings = partial(settings_in, mode=RunMode.DRAIN, strict=True)
    with pytest.raises(StreamingQueryException, match="invalid message 2: bad_nombre"):
        run_stream_to_table(
            spark,
            topic,
            names_table.name,
            "nombre string",
            make_strict_settings(tmp_path / "a"),
        )
    with pytest.raises(StreamingQueryException, match="invalid message 2: bad_temp"):
        totals.run_temperature_totals(
            spark, topic, totals_table.name, make_strict_settings(tmp_path / "b")
        )
    assert names_table.read().isEmpty() and totals_table.read().isEmpty()


def test_job_fails_to_start_when_target_table_is_missing(spark, send, plates, eager):
    with pytest.raises(TableError, match="does not exist"):
        jobs.run_radar_to_warehouse(spark, send(), "absent", plates, eager)
    assert not spark.catalog.tableExists("absent") and not spark.streams.active
