"""Test that replaying multi-file topics gives the same results regardless of file order or dates."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from kerbline.cli import discover_queries
from kerbline.streaming import settings
from tests.support.building import at, append_table_file
from tests.support.comparing import assert_matches_sql
from tests.test_queries_match_sql import SQL_BY_QUERY

STREAMED_TABLES = [
    "telemetry_messages",
    "temperature_messages",
    "verdict_messages",
    "vehicle_photos",
]
QUERIES = [
    "speed_radar",
    "speed_radar_low_latency",
    "attach_vehicle_image",
    "quarantine_telemetry",
    "speed_and_temperature_windows",
    "temperature_totals_sliding",
    "watermark_late_data",
    "congestion_episodes",
    "repeat_ticket_alerts",
    "live_radar_dashboard",
    "radar_silence_alerts",
    "vehicle_latest_position",
]


@pytest.fixture(scope="module")
def around_the_epoch(awkward_data, tmp_path_factory) -> str:
    """Copy the edge-case data, shifting its first midnight to the Unix epoch.

    Each streamed table is split into four files, written out of order.
    """
    data_dir = tmp_path_factory.mktemp("epoch")
    shutil.copytree(
        f"{awkward_data}/glyph_model.parquet", data_dir / "glyph_model.parquet"
    )
    offset = at(86400) - datetime.fromtimestamp(0, timezone.utc)
    for table in STREAMED_TABLES:
        rows = [
            {
                name: value - offset if isinstance(value, datetime) else value
                for name, value in row
            }
            for row in map(
                dict.items, pq.read_table(f"{awkward_data}/{table}.parquet").to_pylist()
            )
        ]
        rows.sort(key=lambda row: row.get("arrival_time") or row["uploaded_at"])
        for part in (1, 0, 2, 3):
            append_table_file(
                data_dir,
                table,
                rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4],
            )
    return str(data_dir)


def test_replay_with_one_file_per_micro_batch_matches_sql(
    spark, around_the_epoch, monkeypatch
):
    def compare(name: str) -> None:
        query = discover_queries()[name]
        try:
            result = query(spark.newSession(), around_the_epoch)
            assert_matches_sql(result, SQL_BY_QUERY[query], around_the_epoch)
        except AssertionError as error:
            raise AssertionError(f"{name}: {error}") from error

    monkeypatch.setattr(settings, "_REPLAY_BYTES_PER_CORE", 1)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(compare, QUERIES))
