"""Exactly-once appends to a Parquet directory shared by concurrent writers.

Spark's built-in appends are not sufficient. Batch appends to the same path share a temporary
directory and write duplicates on retry, and the streaming file sink's metadata log hides files
from other writers.
"""

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame

from kerbline.session import scoped_settings
from kerbline.storage import Folder, ManagedTempDir

# Spark's readers skip names that begin with an underscore.
STAGING_DIR = "_staged"
COMMIT_MARKERS_DIR = "_receipts"

_PARALLEL_MOVES = 8


def commit_marker_name(commit_id: str) -> str:
    return quote(commit_id, safe="")


def write_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], replace: bool = False
) -> None:
    """Write partitioned Parquet with a few large files per partition.

    The path must be new unless ``replace`` is set, which enables dynamic partition overwrite.
    Adaptive query execution splits skewed partitions across tasks and coalesces small ones.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    # File creation has a fixed overhead, so spread even tiny partitions across tasks.
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    with scoped_settings(df.sparkSession, coalesce_conf):
        writer.parquet(path)


def append_files(
    df: DataFrame,
    path: str,
    commit_id: str | None = None,
    partition_by: Sequence[str] = (),
    register_partitions: Callable[[set[str]], None] | None = None,
) -> None:
    """Append rows to a directory. The write is idempotent per ``commit_id``.

    Rows are written to a hidden staging directory, a commit marker records its name, and the files
    are then moved to the target. A retry that finds the marker only moves the remaining files.
    ``register_partitions`` is called with the partition directories before files are moved in.
    """
    target_dir = Folder(df.sparkSession, path)
    markers_dir = target_dir.child(COMMIT_MARKERS_DIR)
    commit_marker = commit_id and commit_marker_name(commit_id)
    if commit_marker and markers_dir.has(commit_marker):
        _promote_staged_files(
            target_dir,
            markers_dir.read_text(commit_marker),
            len(partition_by),
            register_partitions,
        )
        return
    staging_dir = ManagedTempDir(target_dir.child(STAGING_DIR), "append")
    if partition_by:
        write_partitions(df, staging_dir.path, partition_by)
    else:
        df.write.parquet(staging_dir.path)
    if commit_marker:
        markers_dir.write_text(commit_marker, staging_dir.name)
    _promote_staged_files(
        target_dir, staging_dir.name, len(partition_by), register_partitions
    )
    staging_dir.remove()


def _promote_staged_files(
    target_dir: Folder,
    staging_name: str,
    partition_depth: int,
    register_partitions: Callable[[set[str]], None] | None,
) -> None:
    staging_path = f"{STAGING_DIR}/{staging_name}"
    files = target_dir.child(staging_path).names("*/" * partition_depth + "part-*")
    partition_dirs = {posixpath.dirname(name) for name in files} - {""}
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(target_dir.make, partition_dirs))
        if register_partitions:
            register_partitions(partition_dirs)
        list(
            pool.map(
                lambda name: target_dir.move(f"{staging_path}/{name}", name), files
            )
        )
