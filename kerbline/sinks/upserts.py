"""Merge-on-read upserts whose cost scales with the size of the change, not of the table.

Changes are appended without rewriting existing files, and readers merge the rows for each key.
Compaction runs separately from the stream and persists the merged result to keep reads cheap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.sinks.tables import Table, TableLayout, scratch_table

Resolver = Callable[[DataFrame], DataFrame]
"""Merges change rows into the current state. Pre-merging some rows must not affect the result."""


@dataclass(frozen=True, kw_only=True)
class KeyedLayout(TableLayout):
    resolve: Resolver


class KeyedTable:
    """An existing changelog table that is merged on read into the current rows for each key."""

    def __init__(self, spark: SparkSession, name: str, layout: KeyedLayout):
        self._changes = Table(spark, name, layout)
        self._resolve = layout.resolve
        self.name, self.columns = name, self._changes.schema.names

    def upsert(self, changes: DataFrame, commit_id: str | None = None) -> None:
        """Append the changes to the changelog. The write is idempotent per ``commit_id``."""
        self._changes.append(self._resolve(changes.select(self.columns)), commit_id)

    def read(self) -> DataFrame:
        """Return the current rows. Key and partition filters are pushed down to the scan."""
        return self._resolve(self._changes.read()).select(self.columns)

    def compact(self, partition_filter: Column | None = None) -> None:
        """Rewrite all partitions, or those matching the filter, keeping only the current rows.

        These partitions must not receive upserts during compaction.
        """
        self._changes.recover()
        current_df = (
            self.read()
            if partition_filter is None
            else self.read().filter(partition_filter)
        )
        self._changes.replace_all(current_df, partition_filter)


def scratch_keyed_table(
    spark: SparkSession, purpose: str, layout: KeyedLayout
) -> KeyedTable:
    return KeyedTable(spark, scratch_table(spark, purpose, layout).name, layout)


def latest_revision_resolver(keys: Sequence[str]) -> Resolver:
    """Return a resolver that keeps the rows with the latest ``revised_at`` for each key.

    Use it for tables where each revision writes the full set of rows for a key.
    """

    def resolve(df: DataFrame) -> DataFrame:
        revision_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc("revised_at"))
        )
        return df.withColumn("_age", revision_rank).filter("_age = 1").drop("_age")

    return resolve
