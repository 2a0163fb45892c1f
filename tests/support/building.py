"""Builders for small test inputs. All vehicles, plates, cameras and photos are synthetic."""

import json
import os
import random
import string
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.sources.dataset import SCHEMAS

START = datetime(2025, 3, 10, tzinfo=timezone.utc)

GLYPHS = {" ": bytes(8)} | {
    character: random.Random(character).randbytes(8)
    for character in string.ascii_uppercase + string.digits + "-"
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def message(
    message_id: int, seconds: float, payload, delay: float = 0, **attributes
) -> dict:
    """Build a message envelope, JSON-encoding the payload unless it is bytes or None."""
    if payload is not None and not isinstance(payload, bytes):
        payload = json.dumps(payload).encode()
    timestamps = {"event_time": at(seconds), "arrival_time": at(seconds + delay)}
    return {"message_id": message_id, **timestamps, "payload": payload, **attributes}


def make_reading(
    message_id: int,
    seconds: float,
    vehicle_id: str,
    speed: float,
    radar: str = "R1",
    delay: float = 0,
) -> dict:
    """Build a telemetry message, using its ID as the latitude so locations can be traced to it."""
    payload = {
        "vehicle_id": vehicle_id,
        "speed": speed,
        "location": [float(message_id), 0.0],
    }
    return message(message_id, seconds, payload, delay, radar_id=radar)


def make_verdict(
    message_id: int,
    seconds: float,
    vehicle_id: str,
    speed: float,
    radar: str = "R1",
    delay: float = 0,
) -> dict:
    payload = {
        "radar_id": radar,
        "vehicle_id": vehicle_id,
        "avg_speed": speed,
        "coordinates": [1.0, 2.0],
        "is_Ticketed": speed > 40,
    }
    return message(message_id, seconds, payload, delay)


def render_image(*lines: str) -> bytes:
    """Render lines of text as a valid PBM image using the ``GLYPHS`` bitmaps."""
    width = max(map(len, lines))
    cells = np.array(
        [[list(GLYPHS[c]) for c in line.ljust(width)] for line in lines], np.uint8
    )
    return (
        b"P4\n%d %d\n" % (8 * width, 8 * len(lines))
        + cells.transpose(0, 2, 1).tobytes()
    )


def photo(
    photo_id: int,
    seconds: float,
    vehicle_id: str,
    image_bytes: bytes,
    radar: str = "R1",
    delay: float = 0,
) -> dict:
    return {
        "photo_id": photo_id,
        "radar_id": radar,
        "vehicle_id": vehicle_id,
        "captured_at": at(seconds),
        "uploaded_at": at(seconds + delay),
        "image_url": f"photos/{photo_id}",
        "image_bytes": image_bytes,
    }


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> str:
    """Append a Parquet file to a table in ``data_dir`` and return the table's path.

    Each file gets a later modification time than the previous one.
    """
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_path = table_dir / f".{file_index}"
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    mtime = START.timestamp() + file_index
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(table_dir / f"{file_index:05}.parquet")
    return str(table_dir)
