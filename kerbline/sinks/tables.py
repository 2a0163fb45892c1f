"""Crash-safe, retry-safe appends and updates for Parquet tables in the catalog."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbline.plans.scratch import create_scratch_dir
from kerbline.sinks.files import (
    COMMIT_MARKERS_DIR,
    STAGING_DIR,
    append_files,
    commit_marker_name,
    write_partitions,
)
from kerbline.storage import Folder, ManagedTempDir

# The directory name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker file written once a rewrite is fully staged. Contains the name of its commit marker.
_READY = "_READY"

# File listing the partitions that a staged rewrite overwrites even if it has no rows for them.
_SCOPE = "_SCOPE"


class TableError(ValueError):
    """Raised when a table is missing, or its layout or state does not match what a job expects."""


@dataclass(frozen=True)
class TableLayout:
    """A table's expected schema, as a DDL string, and its optional partition column."""

    schema: str
    partition_by: str | None = None


class Table:
    """A handle to an existing Parquet table. The constructor never creates the table.

    Concurrent appends are safe. Only one job at a time may overwrite partitions, and no job may
    append to those partitions during the overwrite.
    """

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout):
        if not spark.catalog.tableExists(name):
            raise TableError(f"table {name} does not exist")
        self.spark, self.name = spark, name
        self.schema = DataType.fromDDL(layout.schema)
        metadata = json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON").first()[0]
        )
        self.partition_by = metadata.get("partition_columns", [])
        self._require_columns(spark.table(name), f"table {name}")
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise TableError(f"table {name} is not a plain Parquet table")
        if layout.partition_by and self.partition_by != [layout.partition_by]:
            raise TableError(
                f"table {name} is not partitioned by {layout.partition_by}"
            )
        self._folder = Folder(spark, metadata["location"])
        self.staging = self._folder.child(STAGING_DIR)

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows.

        Partition paths do not distinguish null from the empty string, so both are read as empty.
        """
        self.spark.catalog.refreshTable(self.name)
        return (
            self.spark.table(self.name)
            .fillna("", self.partition_by)
            .select(self.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in ``df``, one per partition directory."""
        return [
            value for (value,) in df.select(self._partition_column).distinct().collect()
        ]

    def read_partitions(self, values: list) -> DataFrame:
        column = F.col(self._partition_column)
        is_selected = column.isin([value for value in values if value is not None])
        return self.read().filter(
            is_selected | column.isNull() if None in values else is_selected
        )

    def append(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Append rows to the table. The write is idempotent per ``commit_id``."""
        self._require_columns(df, "the input")
        aligned_df = df.select(self.schema.names)
        append_files(
            aligned_df, self._folder.path, commit_id, self.partition_by, self._announce
        )

    def replace_partitions(
        self, df: DataFrame, commit_id: str | None = None, also: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``.

        ``df`` may be derived from the table itself. It is fully staged first, so ``recover`` can
        complete a rewrite that was interrupted between deleting old files and adding new ones.
        """
        self._require_columns(df, "the input")
        commit_marker = commit_marker_name(commit_id or uuid.uuid4().hex)
        staging_dir = ManagedTempDir(self.staging, "rewrite")
        df.write.parquet(staging_dir.path)
        staging_dir.write_text(_SCOPE, json.dumps(list(also), default=str))
        staging_dir.write_text(_READY, commit_marker)
        self._apply(staging_dir, commit_marker)
        staging_dir.remove()

    def replace_all(self, df: DataFrame, scope: Column | None = None) -> None:
        """Overwrite the whole table, or the partitions matching ``scope``, with ``df``."""
        self.recover()
        existing_partitions = self.partitions_of(
            self.read() if scope is None else self.read().filter(scope)
        )
        self.replace_partitions(df, also=existing_partitions)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        The merge is idempotent per ``commit_id``, so ``merge_fn`` can safely increment counters.
        """
        self.recover()
        if commit_id and self.has_committed(commit_id):
            return
        if affected_partitions := self.partitions_of(changes):
            self.replace_partitions(
                merge_fn(self.read_partitions(affected_partitions), changes), commit_id
            )

    def has_committed(self, commit_id: str) -> bool:
        return self._folder.child(COMMIT_MARKERS_DIR).has(commit_marker_name(commit_id))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before planning another one."""
        for staging_dir, commit_marker in self._unfinished_rewrites():
            self._apply(staging_dir, commit_marker)

    @property
    def _partition_column(self) -> str:
        if len(self.partition_by) != 1:
            raise TableError(
                f"table {self.name} needs one partition column to be updated"
            )
        return self.partition_by[0]

    def _unfinished_rewrites(self) -> Iterator[tuple[Folder, str]]:
        for ready_marker in self.staging.names(f"rewrite-*/{_READY}"):
            commit_marker = self.staging.read_text(ready_marker)
            if not self._folder.child(COMMIT_MARKERS_DIR).has(commit_marker):
                yield self.staging.child(ready_marker.partition("/")[0]), commit_marker

    def _read_staged(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def _apply(self, staging_dir: Folder, commit_marker: str) -> None:
        staged_df = self._read_staged(staging_dir)
        partitions = self.partitions_of(staged_df)
        self._register([value] for value in partitions)
        write_partitions(staged_df, self._folder.path, self.partition_by, replace=True)
        written_partitions = set(map(_quote_sql_literal, partitions))
        for value in json.loads(staging_dir.read_text(_SCOPE)):
            if _quote_sql_literal(value) not in written_partitions:
                self._clear(value)
        self._folder.child(COMMIT_MARKERS_DIR).write_text(commit_marker, "")

    def _clear(self, partition) -> None:
        null_columns = ", ".join(["null"] * (len(self.schema) - 1))
        self._sql(
            f"INSERT OVERWRITE IDENTIFIER(:table) {self._partition_spec([partition])} "
            f"SELECT {null_columns} WHERE false"
        )

    def _announce(self, partition_dirs: set[str]) -> None:
        def parse_partition_value(segment: str) -> str | None:
            text = unquote(segment.partition("=")[2])
            return None if text == _NULL_PARTITION else text

        partitions = [
            [parse_partition_value(segment) for segment in path.split("/")]
            for path in partition_dirs
        ]
        # Recovering an interrupted rewrite would overwrite rows appended to its partitions since.
        for staging_dir, _ in self._unfinished_rewrites():
            pending_partitions = set(
                map(
                    _quote_sql_literal,
                    self.partitions_of(self._read_staged(staging_dir)),
                )
            )
            if any(
                _quote_sql_literal(values[0]) in pending_partitions
                for values in partitions
            ):
                raise TableError(
                    f"table {self.name} has an unfinished rewrite; recover it first"
                )
        self._register(partitions)

    def _register(self, partitions: Iterable[list]) -> None:
        if specs := " ".join(self._partition_spec(values) for values in partitions):
            self._sql(f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {specs}")

    def _partition_spec(self, values: list) -> str:
        pairs = (
            f"`{name}` = {_quote_sql_literal(value)}"
            for name, value in zip(self.partition_by, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name})

    def _require_columns(self, df: DataFrame, label: str) -> None:
        expected_dtypes = sorted(
            (field.name, field.dataType.simpleString()) for field in self.schema
        )
        if sorted(df.dtypes) != expected_dtypes:
            raise TableError(
                f"{label} has columns {sorted(df.dtypes)}, expected {expected_dtypes}"
            )


def _quote_sql_literal(value) -> str:
    if value is None or value == "":
        return "null"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(
    spark: SparkSession, name: str, layout: TableLayout, location: str
) -> Table:
    """Create an empty table. This is an admin operation that jobs never run implicitly."""
    partition_clause = (
        f"PARTITIONED BY (`{layout.partition_by}`)" if layout.partition_by else ""
    )
    table_dir = Folder(spark, location)
    table_dir.make()
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({layout.schema}) USING parquet {partition_clause} "
        f"LOCATION {_quote_sql_literal(table_dir.path)}",
        {"table": name},
    )
    return Table(spark, name, layout)


def scratch_table(spark: SparkSession, purpose: str, layout: TableLayout) -> Table:
    """Create an empty, uniquely named table for runs that must not modify production tables."""
    name = f"{purpose}_{uuid.uuid4().hex}"
    return create_table(spark, name, layout, create_scratch_dir(spark, purpose))
