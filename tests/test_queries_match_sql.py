"""Compare each query's result with an independent reference implementation in DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.basics import queries as basics
from kerbline.basics import sql as basics_sql
from kerbline.ingest import queries as ingest
from kerbline.ingest import sql as ingest_sql
from kerbline.monitoring import queries as monitoring
from kerbline.monitoring import sql as monitoring_sql
from kerbline.monitoring.congestion import congestion_episodes
from kerbline.network import queries as network
from kerbline.network import sql as network_sql
from kerbline.plates import queries as plates
from kerbline.plates import sql as plates_sql
from kerbline.quality import queries as quality
from kerbline.quality import sql as quality_sql
from kerbline.radar import queries as radar
from kerbline.radar import sql as radar_sql
from kerbline.radar.passes import PASS_KEY, Rules, find_passes_with_speeds
from kerbline.radar.readings import load_readings
from kerbline.reports import queries as reports
from kerbline.reports import sql as reports_sql
from kerbline.sections import queries as sections
from kerbline.sections import sql as sections_sql
from kerbline.sensors import queries as sensors
from kerbline.sensors import sql as sensors_sql
from kerbline.text import queries as text
from kerbline.text import sql as text_sql
from kerbline.vision import queries as vision
from kerbline.vision import sql as vision_sql
from kerbline.warehouse import queries as warehouse
from kerbline.warehouse import sql as warehouse_sql
from tests.support.comparing import assert_matches_sql

SQL_BY_QUERY = {
    radar.speed_radar: radar_sql.PUBLISHED_VERDICTS,
    radar.speed_radar_low_latency: radar_sql.TIMELY_VERDICTS,
    radar.radar_to_warehouse: radar_sql.WAREHOUSE_AFTER_RADAR,
    radar.repair_quarantined_telemetry: radar_sql.REPAIRED_TELEMETRY,
    radar.decode_telemetry: radar_sql.LANDED_READINGS,
    radar.quarantine_telemetry: radar_sql.INVALID_TELEMETRY,
    radar.vehicle_passes: radar_sql.PASSES_WITH_SPEEDS,
    radar.count_outcomes: radar_sql.OUTCOME_COUNTS,
    radar.attach_vehicle_image: radar_sql.TICKETS_WITH_TIMELY_PHOTOS,
    radar.external_model_inference: radar_sql.TICKETS_WITH_PLATES,
    radar.classify_speed: radar_sql.PASS_VERDICTS,
    radar.split_tagged: radar_sql.PASSES_BY_OUTCOME,
    vision.batch_inference: vision_sql.TEXTS_IN_PHOTOS,
    vision.extract_license_plate: vision_sql.PLATES_IN_DETECTIONS,
    ingest.stream_to_table: ingest_sql.NAMES,
    ingest.read_message_stream: ingest_sql.VERDICT_DELIVERIES,
    ingest.publish_messages: ingest_sql.SHARED_TOPIC,
    ingest.append_to_table: ingest_sql.APPENDED_CITIES,
    ingest.decode_json_messages: ingest_sql.VERDICT_RECORDS,
    ingest.encode_json_messages: ingest_sql.CITY_MESSAGES,
    ingest.console_sink: ingest_sql.FEED_RECORD_COUNTS,
    sensors.temperature_totals_fixed: sensors_sql.FIXED_TOTALS,
    sensors.temperature_totals_sliding: sensors_sql.SLIDING_TOTALS,
    sensors.sensor_sliding_totals: sensors_sql.SENSOR_SLIDING_TOTALS,
    sensors.speed_and_temperature_windows: sensors_sql.ROAD_CONDITIONS,
    sensors.watermark_late_data: sensors_sql.KEPT_AND_DROPPED,
    sensors.tumbling_window: sensors_sql.FIXED_TOTALS,
    sensors.sliding_window: sensors_sql.SLIDING_TOTALS,
    sensors.extract_json_field: sensors_sql.TEMPERATURE_FIELDS,
    text.flat_map_tokens: text_sql.DOCUMENT_WORDS,
    basics.scale_values: basics_sql.SCALED_VALUES,
    basics.map_columns: basics_sql.DOUBLED_VALUES,
    basics.apply_row_function: basics_sql.QUADRUPLED_VALUES,
    basics.apply_with_lifecycle: basics_sql.COMPOSED_CITIES,
    basics.key_by: basics_sql.KEYED_SPEEDS,
    basics.combine_per_key: basics_sql.USER_TOTALS,
    basics.combine_globally: basics_sql.GRAND_TOTAL,
    basics.avg_per_key: basics_sql.VEHICLE_MEANS,
    basics.last_per_key: basics_sql.LATEST_READINGS,
    basics.session_window: basics_sql.VEHICLE_SESSIONS,
    basics.group_by_key: basics_sql.CITIES_BY_COUNTRY,
    basics.cogroup_by_key: basics_sql.CITIES_BY_COUNTRY_AND_FEED,
    basics.union_all: basics_sql.MERGED_TOPICS,
    basics.partition_by_category: basics_sql.ROUTED_CITIES,
    basics.create_table: basics_sql.LISTED_COUNTRY_COUNTS,
    warehouse.verdict_topic_to_warehouse: warehouse_sql.CURRENT_VERDICTS,
    warehouse.verdict_versions: warehouse_sql.VERDICT_VERSIONS,
    warehouse.expire_unfined_verdicts: warehouse_sql.RETAINED_AND_EXPIRED_TOTALS,
    warehouse.radar_backfill: warehouse_sql.DAILY_VERDICT_TOTALS,
    warehouse.apply_plate_reviews: warehouse_sql.REVIEWED_PLATES,
    warehouse.fill_missing_plates: warehouse_sql.FILLED_PLATES,
    monitoring.live_radar_dashboard: monitoring_sql.DASHBOARD_WINDOWS,
    monitoring.vehicle_latest_position: monitoring_sql.LATEST_POSITIONS,
    monitoring.radar_silence_alerts: monitoring_sql.SILENCES,
    monitoring.repeat_ticket_alerts: monitoring_sql.REPEAT_TICKET_ALERTS,
    monitoring.congestion_episodes: monitoring_sql.CONGESTION_EPISODES,
    quality.verdict_audit: quality_sql.RULE_VIOLATIONS,
    quality.double_tickets: quality_sql.DOUBLE_TICKETS,
    quality.late_verdict_corrections: quality_sql.LATE_CORRECTIONS,
    quality.evidence_reconciliation: quality_sql.EVIDENCE_FINDINGS,
    quality.duplicate_photos: quality_sql.DUPLICATE_PHOTOS,
    quality.payload_field_drift: quality_sql.PAYLOAD_FIELDS,
    quality.radar_feed_health: quality_sql.FEED_HEALTH,
    quality.glitch_verdicts: quality_sql.GLITCH_VERDICTS,
    quality.resent_readings: quality_sql.RESENT_READINGS,
    quality.lateness_tradeoff: quality_sql.INCOMPLETE_PASSES_BY_WAIT,
    reports.enforcement_rollup: reports_sql.ENFORCEMENT_TOTALS,
    reports.speeding_by_hour_of_week: reports_sql.SPEEDING_BY_HOUR_OF_WEEK,
    reports.weekly_ticket_trend: reports_sql.WEEKLY_TREND,
    reports.ticket_heatmap: reports_sql.HEATMAP,
    reports.speed_limit_scenarios: reports_sql.LIMIT_SCENARIOS,
    reports.top_speeders: reports_sql.TOP_SPEEDERS,
    reports.repeat_offenders: reports_sql.REPEAT_OFFENDERS,
    reports.ticket_deterrence: reports_sql.DETERRENCE,
    reports.speed_percentiles: reports_sql.SPEED_PERCENTILES,
    plates.plate_read_accuracy: plates_sql.READ_ACCURACY,
    plates.plate_character_confusions: plates_sql.CHARACTER_CONFUSIONS,
    plates.suspect_plate_reads: plates_sql.SUSPECT_READS,
    plates.cloned_plates: plates_sql.CLONED_PLATES,
    plates.vehicle_identity_groups: plates_sql.IDENTITY_GROUPS,
    sections.interpolate_route: sections_sql.MEASURING_POINTS,
    sections.section_blind_spots: sections_sql.POINT_PROFILE,
    sections.misplaced_readings: sections_sql.MISPLACED_READINGS,
    sections.section_travel_speed: sections_sql.TRAVEL_SPEEDS,
    sections.harsh_speed_changes: sections_sql.HARSH_SPEED_CHANGES,
    sections.session_gap_sensitivity: sections_sql.GAP_SENSITIVITY,
    sections.peak_section_occupancy: sections_sql.PEAK_OCCUPANCY,
    sections.speeding_hotspots: sections_sql.SPEEDING_HOTSPOTS,
    network.vehicle_trips: network_sql.VEHICLE_TRIPS,
    network.origin_destination_matrix: network_sql.TRIPS_BETWEEN_DISTRICTS,
    network.link_travel_times: network_sql.LINK_TRAVEL_TIMES,
    network.racing_pairs: network_sql.RACING_PAIRS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since one query on small data uses few cores."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(
            query(spark.newSession(), data_dir), SQL_BY_QUERY[query], data_dir
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, data): pool.submit(compare, query, request.getfixturevalue(data))
        for query, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, data):
    comparisons[query, data].result()


def test_batch_passes_and_congestion_episodes_match_streaming_results(spark, any_data):
    readings = load_readings(spark, any_data)
    passes = find_passes_with_speeds(readings, Rules.gap).select(
        *PASS_KEY, "pass_end", "readings", "speeds", "avg_speed", "lat", "lon"
    )
    assert_matches_sql(passes, radar_sql.PASSES_WITH_SPEEDS, any_data)
    assert_matches_sql(
        congestion_episodes(readings), monitoring_sql.CONGESTION_EPISODES, any_data
    )
