"""Scratch storage in the cluster's shared directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbline.storage import Folder, ManagedTempDir

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[ManagedTempDir] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="kerbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage. By default it is deleted on application exit."""
    temp_dir = ManagedTempDir(Folder(spark, get_shared_dir(spark)), f"kerbline-{label}")
    temp_dir.make()
    if (scoped_dirs := _scoped_temp_dirs.get()) is None:
        temp_dir.remove_on_exit()
    else:
        scoped_dirs.append(temp_dir)
    return temp_dir.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in the block when it exits.

    Long-running jobs must use this to keep scratch data from accumulating.
    """
    scoped_dirs: list[ManagedTempDir] = []
    token = _scoped_temp_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    This computes it once, truncates its lineage, survives executor loss and gives the optimiser
    accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = create_scratch_dir(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
