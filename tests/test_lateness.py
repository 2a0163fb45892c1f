"""Tests that a stored topic's lateness, computed from Parquet footers, matches a full scan."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from kerbline.functions.clock import MILLISECOND, SECOND
from kerbline.radar.queries import decode_telemetry
from kerbline.sources import topics
from kerbline.streaming import settings
from tests.support.building import append_table_file, make_reading
from tests.support.comparing import collect_sorted_values


def write(
    path, mtime: int, seconds: list, unit="us", name="event_time", **options
) -> None:
    timestamps = pa.array(seconds, pa.timestamp("s", "UTC")).cast(
        pa.timestamp(unit, "UTC")
    )
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table({name: timestamps}), path, row_group_size=2, **options)
    os.utime(path, (mtime, mtime))


@pytest.fixture
def no_scan(monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "parquet", lambda *_: pytest.fail("the rows were read")
    )


def test_lateness_from_footers_handles_nulls_empty_files_and_mtime_ties(
    spark, tmp_path, no_scan
):
    partition_dir = tmp_path / "day=a b%3A"
    write(partition_dir / "1.parquet", 1, [-5, 40, None, None, 100, None])
    write(partition_dir / "2.parquet", 2, [])
    write(partition_dir / "3.parquet", 3, [None])
    write(partition_dir / "4.parquet", 4, [500, 510], unit="ms")
    write(partition_dir / "5.parquet", 4, [300, 300])
    write(partition_dir / "_hidden.parquet", 5, [0])
    for path, expected_seconds in [
        (tmp_path, 210),
        (partition_dir / "1.parquet", 105),
        (partition_dir / "[345]*", 210),
    ]:
        lateness = topics.compute_max_lateness(spark, str(path), "event_time")
        assert lateness == expected_seconds * SECOND + MILLISECOND


@pytest.mark.parametrize(
    "oldest, options",
    [
        (10, {"write_statistics": False}),
        (10, {"use_deprecated_int96_timestamps": True}),
        (10, {"name": "EVENT_TIME"}),
        (-(10**10), {}),
    ],
)
def test_falls_back_to_scan_when_any_footer_lacks_usable_statistics(
    spark, tmp_path, oldest, options
):
    write(tmp_path / "1.parquet", 1, [90, 100])
    write(tmp_path / "2.parquet", 2, [oldest, None, 20], **options)
    assert topics._read_spans_from_metadata(spark, str(tmp_path), "event_time") is None
    lateness = topics.compute_max_lateness(spark, str(tmp_path), "event_time")
    assert lateness == (100 - oldest) * SECOND + MILLISECOND


def test_empty_topic_has_minimum_lateness(spark, tmp_path):
    assert (
        topics.compute_max_lateness(spark, str(tmp_path), "event_time") == MILLISECOND
    )


def test_keeps_late_readings_and_deduplicates_without_scan(
    spark, tmp_path, no_scan, monkeypatch
):
    monkeypatch.setattr(settings, "_REPLAY_BYTES_PER_CORE", 1)
    # The readings are synthetic. Each file is processed as one micro-batch.
    for message_ids in ([2, 2], [8], [9], [1, 2]):
        append_table_file(
            tmp_path,
            "telemetry_messages",
            [make_reading(n, n * 9000, "A", 50, None) for n in message_ids],
        )
    assert collect_sorted_values(
        decode_telemetry(spark, str(tmp_path)), "message_id"
    ) == [1, 2, 8, 9]
