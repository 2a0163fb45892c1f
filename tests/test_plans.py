"""Test query plan properties that determine whether jobs scale to large, skewed data."""

import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kerbline.cli import discover_queries
from kerbline.functions.clock import HOUR, SECOND
from kerbline.network.trips import build_vehicle_trips
from kerbline.operators.grouping import top_n_per_key
from kerbline.operators.joins import join_null_safe
from kerbline.operators.sessions import Measure, sessions
from kerbline.plans import scratch
from kerbline.plans.sizing import collect_if_small, estimate_slice_duration
from kerbline.radar import jobs
from kerbline.radar.passes import compute_verdicts
from kerbline.radar.photos import attach_photos, read_photos_for_passes
from kerbline.radar.readings import parse_readings
from kerbline.session import scoped_settings
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table, table_path
from kerbline.streaming.engine import engine_settings
from kerbline.streaming.settings import StateStore, build_replay_settings

# One typed parse of every message, plus a fallback parse for the few ambiguous ones.
PARSES_PER_DECODING = 2

ANALYTICAL_PACKAGES = {"plates", "quality", "reports", "sections"}
ANALYTICAL_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] in ANALYTICAL_PACKAGES
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYTICAL_QUERIES)
def test_analytical_queries_avoid_cross_joins_udfs_and_reparsing(
    spark, awkward_data, plan_of, name
):
    result = ANALYTICAL_QUERIES[name](spark, awkward_data)
    result.toArrow()
    plan = plan_of(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", plan)
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("from_json(") <= PARSES_PER_DECODING


def test_envelope_filters_are_pushed_down_and_json_is_not_parsed_per_filter(
    spark, awkward_data, plan_of
):
    readings = parse_readings(read_table(spark, awkward_data, "telemetry_messages"))
    filtered_df = readings.filter(
        "radar_id = 'R1' AND speed > 40 AND vehicle_id <> 'x'"
    ).select("speed")
    plan = plan_of(filtered_df, "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(radar_id,R1\)", plan)
    assert "arrival_time" not in plan
    assert plan.count("from_json(") == PARSES_PER_DECODING


def test_join_to_own_aggregate_splits_skewed_partition(spark, plan_of):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with scoped_settings(spark, skew_join_conf):
        joined = join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined)


def test_sessions_pre_aggregate_before_shuffling_by_key(spark, plan_of):
    df = spark.range(100).selectExpr(
        "id % 3 AS k", "timestamp_seconds(id) AS event_time"
    )
    plan = plan_of(sessions(df, ["k"], 15 * SECOND, {"n": Measure(F.sum, F.lit(1))}))
    first_shuffle, upstream_plan = plan.rpartition("Exchange")[2].split("\n", 1)
    assert re.search(r"hashpartitioning\(k#\w+, \S+, 8\)", first_shuffle)
    assert "partial_min" in upstream_plan and plan.count("Exchange") == 2


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100_000).withColumn("key", F.col("id") % 3)
    plan = plan_of(top_n_per_key(df, ["key"], ["id"], 1000))
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_slice_duration_decreases_with_input_size(spark):
    small, large, huge = (
        estimate_slice_duration(spark.range(10**n), HOUR) for n in (3, 11, 15)
    )
    assert HOUR == small > large > huge == SECOND


def test_collect_if_small_returns_all_rows_or_none(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_state_store_defaults_to_rocksdb_unless_overridden(spark):
    def uses_rocksdb(settings) -> bool:
        with engine_settings(spark, settings, closes_windows=True):
            return "RocksDB" in spark.conf.get(
                "spark.sql.streaming.stateStore.providerClass"
            )

    original_conf = spark.conf.getAll
    settings = build_replay_settings(spark)
    assert uses_rocksdb(settings) and not uses_rocksdb(
        replace(settings, state_store=StateStore.HEAP)
    )
    assert spark.conf.getAll == original_conf


def test_windowed_stream_and_quarantine_share_one_parse(spark, awkward_data):
    table = scratch_table(spark, "passes", jobs.PASSES_TABLE)
    telemetry_path = table_path(awkward_data, "telemetry_messages")
    settings = replace(
        build_replay_settings(spark, quarantine=True), state_store=StateStore.HEAP
    )
    job = jobs.run_vehicle_passes(spark, telemetry_path, table.name, settings)
    input_row_count = sum(
        source.numInputRows
        for batch in job.query.recentProgress
        for source in batch.sources
    )
    assert input_row_count == spark.read.parquet(telemetry_path).count() + 1
    assert (
        not spark.read.parquet(settings.quarantine).isEmpty()
        and not table.read().isEmpty()
    )


def test_photos_are_semi_joined_before_shuffle_and_radar_filter_is_pushed_down(
    spark, awkward_data, plan_of
):
    readings = parse_readings(read_table(spark, awkward_data, "telemetry_messages"))
    tickets = scratch.materialise(
        compute_verdicts(readings).filter("is_ticketed AND radar_id = 'R1'")
    )
    photos = read_photos_for_passes(tickets, table_path(awkward_data, "vehicle_photos"))
    assert re.search(
        r"PushedFilters: .*EqualTo\(radar_id,R1\)", plan_of(photos, "formatted")
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(attach_photos(tickets, photos))
    plan_above_image_scan = re.split(r"FileScan parquet \[[^\]]*image_bytes", plan)[0]
    assert re.search(
        "BroadcastHashJoin .*LeftSemi",
        plan_above_image_scan.rpartition("Exchange hash")[2],
    )


def test_vehicle_stops_are_aggregated_per_trip(spark, awkward_data, plan_of):
    plan = plan_of(
        build_vehicle_trips(read_table(spark, awkward_data, "verdict_history"))
    )
    last_shuffle, upstream_plan = plan.partition("Exchange")[2].split("\n", 1)
    assert re.search(r"hashpartitioning\(vehicle_id#\d+, trip_start#", last_shuffle)
    assert upstream_plan.count("collect_list") == 1


def test_scratch_data_is_written_to_shared_dir_and_deleted_on_exit(spark):
    with scratch.short_lived_scratch():
        scratch_file = Path(
            urlparse(scratch.materialise(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert scratch_file.is_relative_to(urlparse(scratch.get_shared_dir(spark)).path)
    assert not scratch_file.exists()


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
