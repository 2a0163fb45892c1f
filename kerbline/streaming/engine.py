"""Spark configuration applied when starting streaming queries."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kerbline.functions.json import ALLOW_DUPLICATE_KEYS_CONF
from kerbline.session import scoped_settings
from kerbline.storage import Folder
from kerbline.streaming.settings import StateStore, StreamSettings

_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Merge session windows within each partition before the shuffle to reduce a hot key to a few rows.
_BASE_CONF = {f"{_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true"}

_ROCKSDB_STATE_CONF = {
    f"{_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Renames are already atomic on a mounted file system, and Hadoop's FileContext API would spawn
# several processes for each checkpoint file.
_MOUNTED_CHECKPOINT_CONF = {
    f"{_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config at startup, so query starts must be serialised across threads.
_query_start_lock = threading.Lock()


@contextmanager
def engine_settings(
    spark: SparkSession, stream: StreamSettings, closes_windows: bool
) -> Iterator[None]:
    """Temporarily configure the session to start a query, keeping any state store already set."""
    defaults = _BASE_CONF | ALLOW_DUPLICATE_KEYS_CONF
    if stream.state_store is StateStore.DISK:
        defaults |= _ROCKSDB_STATE_CONF
    if Folder(spark, stream.checkpoint).path.startswith("file:"):
        defaults |= _MOUNTED_CHECKPOINT_CONF
    with _query_start_lock:
        conf = {
            key: value
            for key, value in defaults.items()
            if not spark.conf.get(key, None)
        }
        # No-data micro-batches are needed to close windows and serve no purpose otherwise.
        conf[f"{_CONF_PREFIX}.noDataMicroBatches.enabled"] = str(closes_windows).lower()
        if stream.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(stream.state_partitions)
        with scoped_settings(spark, conf):
            yield
