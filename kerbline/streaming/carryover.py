"""A versioned state table persisted between micro-batches.

Spark's state store handles keyed windows. This handles state that spans keys, such as the latest
event of a whole topic, using ordinary joins and aggregations.
"""

from pyspark.sql import DataFrame

from kerbline.sources.literals import create_literal_df
from kerbline.storage import Folder, ManagedTempDir
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch


class VersionedState:
    """A state table stored in a job's checkpoint directory and versioned by micro-batch ID."""

    def __init__(self, job: StreamJob, name: str, schema: str):
        self._spark, self._schema = job.spark, schema
        self._folder = Folder(job.spark, job.settings.checkpoint).child(name)
        self._own_versions: list[ManagedTempDir] = []

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the latest state committed before ``batch``. A replay reads the same state."""
        committed_names = (
            marker.partition("/")[0] for marker in self._folder.names("*/_SUCCESS")
        )
        versions = [(int(name.partition("-")[0]), name) for name in committed_names]
        prior_versions = [version for version in versions if version[0] < batch.number]
        if not prior_versions:
            return create_literal_df(self._spark, [], self._schema)
        return self._read(max(prior_versions)[1])

    def save(self, batch: MicroBatch, state_df: DataFrame) -> DataFrame:
        """Write a new state version for ``batch`` and return it as read back from storage."""
        version = ManagedTempDir(self._folder, str(batch.number))
        state_df.write.parquet(version.path)
        self._own_versions.append(version)
        if len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()
        return self._read(version.name)

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{name}"
        )
