"""Runtime settings for streaming jobs, independent of their transformation logic."""

from dataclasses import dataclass
from datetime import timedelta
from enum import Enum

from pyspark.sql import SparkSession

from kerbline.functions.clock import DAY, HOUR, MINUTE, SECOND
from kerbline.plans.scratch import create_scratch_dir

_REPLAY_BYTES_PER_CORE = 64 << 20


class RunMode(Enum):
    """Execution mode of a streaming job."""

    LIVE = "live"
    """Run in the background until stopped."""

    CATCH_UP = "catch-up"
    """Process available data and stop. Open windows stay in the checkpoint for the next run."""

    DRAIN = "drain"
    """Process available data, close all windows and stop permanently."""


class StateStore(Enum):
    """State store backend that executors use for open windows and message ids."""

    DISK = "disk"
    """RocksDB, which supports state of any size."""

    HEAP = "heap"
    """In-memory store, which is faster if the state is known to fit."""


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Shared directory for offsets and state. A job resumes from it after any stop.
        mode: Execution mode of the job.
        lateness: Watermark delay: how far a message may lag the latest event time and still be
            included in its window. Later messages are quarantined. None, allowed only in drain
            mode, derives the delay from the input so that no message is late.
        max_clock_lead: How far a message's event time may be ahead of its arrival time in a
            windowed job. Messages beyond this are quarantined, since a single skewed clock would
            otherwise advance the watermark and close the windows of all keys.
        redelivery_window: How long non-windowed jobs, which accept arbitrarily late messages,
            retain a message id for deduplication.
        redelivery_salts: If above 1, duplicates of a message are salted across this many tasks and
            partially deduplicated first, instead of all going to one task. This doubles the state,
            so use it only for topics skewed by bursts of a single message. Enabling or disabling
            it requires a new checkpoint.
        quarantine: Directory for invalid and quarantined messages. If unset, invalid messages are
            skipped and quarantined ones go to the checkpoint's ``set-aside`` directory.
        strict: Fail on the first invalid message instead of skipping or quarantining it.
        trigger_interval: Interval between the micro-batches of a live job.
        files_per_batch: Maximum number of input files per micro-batch.
        bytes_per_batch: Maximum input size per micro-batch, as an alternative to
            ``files_per_batch``. A file above the limit forms its own batch.
        state_store: State store backend. Fixed once the checkpoint is created.
        state_partitions: Number of state partitions, defaulting to
            ``spark.sql.shuffle.partitions``. Fixed once the checkpoint is created.
    """

    checkpoint: str
    mode: RunMode = RunMode.LIVE
    lateness: timedelta | None = 6 * HOUR
    max_clock_lead: timedelta | None = MINUTE
    redelivery_window: timedelta = 7 * DAY
    redelivery_salts: int = 1
    quarantine: str | None = None
    strict: bool = False
    trigger_interval: timedelta = 10 * SECOND
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    state_store: StateStore = StateStore.DISK
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.lateness is None and self.mode is not RunMode.DRAIN:
            raise ValueError(
                "lateness can only be measured on input that is complete, in a drain"
            )


def build_replay_settings(
    spark: SparkSession, quarantine: bool = False
) -> StreamSettings:
    """Build settings to replay a whole stored topic in scratch space without dropping late rows.

    Micro-batch size scales with the core count, and state is evicted as the watermark advances.
    """
    scratch_dir = create_scratch_dir(spark, "replay")
    num_cores = spark.sparkContext.defaultParallelism
    return StreamSettings(
        checkpoint=f"{scratch_dir}/checkpoint",
        mode=RunMode.DRAIN,
        lateness=None,
        max_clock_lead=None,
        quarantine=f"{scratch_dir}/quarantine" if quarantine else None,
        bytes_per_batch=num_cores * _REPLAY_BYTES_PER_CORE,
        state_partitions=num_cores,
    )
