"""Distributed listing and reading of directories with very large numbers of files.

This runs on the executors, whereas Spark's built-in readers collect every file name in a single
process before opening any file.
"""

import json
import math
import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.rows import union_all
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import get_shuffle_partitions
from kerbline.storage import Folder

# Skip hidden files and in-progress copies, as Spark's readers do.
_IGNORED_PATH_PATTERN = r"(^|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)$"

_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "is_folder": pa.bool_(), "length": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000

_BATCH_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10

_MICROS_PER_UNIT = {"milliseconds": 1000, "microseconds": 1}

# Spark may rebase timestamps before 1900 from the legacy calendar on read.
_FIRST_UNCONVERTED_MICROS = -2_208_988_800_000_000


def is_arrow_accessible(folder: Folder) -> bool:
    """Return whether Arrow can access the directory, as ``list_files`` and ``read_files`` need."""
    try:
        fs, root = _open_store(folder.path)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def list_files(folder: Folder) -> DataFrame:
    """List files recursively, returning the relative path (``name``) and ``length`` of each.

    The traversal is breadth-first, with each level's subdirectories distributed across tasks.
    """
    address = folder.path

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_store(address)
        prefixes = chain.from_iterable(batch["prefix"].to_pylist() for batch in batches)
        entries = (
            (prefix + name, *metadata)
            for prefix in prefixes
            for name, *metadata in _list_entries(fs, f"{root}/{prefix}")
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)

    pending_df = folder.spark.range(1).select(F.lit("").alias("prefix"))
    num_pending = 1
    level_dfs = []
    while num_pending:
        partitioned_df = pending_df.repartition(
            min(num_pending, get_shuffle_partitions(pending_df))
        )
        entries_df = partitioned_df.mapInArrow(
            list_directories, "name string, is_folder boolean, length bigint"
        )
        level_dfs.append(
            materialise(entries_df.filter(~F.col("name").rlike(_IGNORED_PATH_PATTERN)))
        )
        pending_df = (
            level_dfs[-1]
            .filter("is_folder")
            .select(F.concat("name", F.lit("/")).alias("prefix"))
        )
        num_pending = pending_df.count()
    return union_all(*level_dfs).filter(~F.col("is_folder")).drop("is_folder")


def read_files(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of each listed file, skipping any deleted since."""
    address = folder.path

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_store(address)
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with suppress(FileNotFoundError), fs.open_input_file(
                f"{root}/{name}"
            ) as file:
                rows.append({"path": f"{address}/{name}", "content": file.read()})
                buffered_bytes += file.size()
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    files_df = materialise(files_df.select("name", "length"))
    read_cost = F.zeroifnull(F.sum(F.col("length") + _OPEN_COST_BYTES))
    num_files, total_bytes = files_df.agg(F.count("*"), read_cost).first()
    num_cores = folder.spark.sparkContext.defaultParallelism
    num_tasks = max(
        1, min(num_files, max(num_cores, math.ceil(total_bytes / _TASK_BYTES)))
    )
    contents_df = files_df.repartition(num_tasks).mapInArrow(
        read_contents, "path string, content binary"
    )
    # Spark estimates the size from the file listing and would otherwise broadcast the contents
    # in a join.
    return contents_df.hint("merge")


def recorded_time_range(address: str, column: str) -> list[int] | None:
    """Return a timestamp column's min and max in microseconds from a Parquet file's footer.

    Return an empty list if there are no rows or only nulls, and None if the footer statistics are
    missing or unusable.
    """
    try:
        fs, path = _open_store(address)
        footer = pq.read_metadata(path, filesystem=fs)
        column_index = [field.path for field in footer.schema].index(column)
    except (pa.ArrowException, OSError, ValueError):
        return None
    unit = json.loads(footer.schema[column_index].logical_type.to_json()).get(
        "timeUnit"
    )
    bounds = []
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = row_group.column(column_index).statistics
        if stats and stats.has_min_max and unit in _MICROS_PER_UNIT:
            bounds += [
                value * _MICROS_PER_UNIT[unit]
                for value in (stats.min_raw, stats.max_raw)
            ]
        elif row_group.num_rows != (stats.null_count if stats else 0):
            return None
    if not bounds:
        return []
    return (
        [min(bounds), max(bounds)] if min(bounds) >= _FIRST_UNCONVERTED_MICROS else None
    )


def _open_store(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(address, safe="/:@"))


def _list_entries(fs: FileSystem, path: str) -> Iterator[tuple[str, bool, int | None]]:
    """Yield ``(name, is_folder, length)`` for each entry of a directory, without recursing."""
    if not isinstance(fs, LocalFileSystem):
        for entry in fs.get_file_info(FileSelector(path, allow_not_found=True)):
            yield entry.base_name, entry.type == FileType.Directory, entry.size
        return
    # Arrow loads the whole listing at once; a local or mounted directory can be scanned lazily.
    with suppress(FileNotFoundError), os.scandir(os.fsencode(path)) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                yield entry.name.decode(
                    errors="replace"
                ), entry.is_dir(), entry.stat().st_size
