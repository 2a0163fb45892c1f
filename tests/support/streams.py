"""Helpers for running a streaming job with simulated restarts between input batches."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq

from kerbline.streaming.settings import RunMode, StreamSettings
from tests.support.building import append_table_file


def settings_in(folder: Path, **changes) -> StreamSettings:
    settings = StreamSettings(
        str(folder / "checkpoint"), RunMode.CATCH_UP, state_partitions=3
    )
    return replace(settings, **changes)


def delete_last_commit(settings: StreamSettings) -> None:
    """Make Spark replay its last micro-batch, simulating a crash just before the commit."""
    commits_dir = Path(settings.checkpoint, "results", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(
    run_job: Callable[[StreamSettings], object],
    settings: StreamSettings,
    source_dir: str,
    target_dir: Path,
    tables: Sequence[str],
    num_runs: int = 3,
) -> None:
    """Feed the tables to the job in arrival order, one chunk per run, and drain on the last run.

    Each restart first replays the previous micro-batch. Chunks are split by row count, so their
    boundaries fall within vehicle passes, between equal arrival times and between duplicates.
    """

    def get_arrival_time(row: dict):
        return row.get("arrival_time") or row["uploaded_at"]

    rows_by_table = {
        table: sorted(
            pq.read_table(f"{source_dir}/{table}.parquet").to_pylist(),
            key=get_arrival_time,
        )
        for table in tables
    }
    for run_index in range(num_runs):
        for table, sorted_rows in rows_by_table.items():
            start, end = (
                len(sorted_rows) * i // num_runs for i in (run_index, run_index + 1)
            )
            append_table_file(target_dir, table, sorted_rows[start:end])
        if run_index:
            delete_last_commit(settings)
        run_job(
            replace(
                settings,
                mode=RunMode.DRAIN if run_index == num_runs - 1 else RunMode.CATCH_UP,
            )
        )
