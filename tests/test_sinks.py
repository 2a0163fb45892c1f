"""Test table and topic sinks under repeated, concurrent and interrupted writes."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kerbline.sinks.tables import Table, TableError, TableLayout, scratch_table
from kerbline.sinks.topics import publish
from kerbline.sources.literals import create_literal_df
from kerbline.sources.messages import ENVELOPE_SCHEMA
from kerbline.storage import Folder
from tests.support.building import message
from tests.support.comparing import collect_sorted_values

LAYOUT = TableLayout("part string, n bigint", partition_by="part")


class SimulatedCrash(Exception):
    """Raised to simulate an application crash during a write."""


@pytest.fixture
def table(spark):
    return scratch_table(spark, "numbers", LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, LAYOUT.schema)


def content(table):
    return collect_sorted_values(table.read(), "part", "n")


def added_up(stored, changes):
    return stored.unionByName(changes).groupBy("part").agg(F.sum("n").alias("n"))


def test_missing_table_raises_and_is_not_created(spark):
    with pytest.raises(TableError, match="does not exist"):
        Table(spark, "absent", LAYOUT)
    assert not spark.catalog.tableExists("absent")


@pytest.mark.parametrize(
    "declared",
    [
        TableLayout("part string"),
        TableLayout("part string, n int"),
        TableLayout(LAYOUT.schema, "n"),
    ],
)
def test_rejects_schema_or_partitioning_mismatch(spark, table, declared):
    with pytest.raises(TableError):
        Table(spark, table.name, declared)


def test_append_preserves_existing_rows_and_is_visible_to_sql(spark, table, rows):
    spark.sql(f"INSERT INTO {table.name} (part, n) VALUES ('a', 0)")
    edge_case_rows = [("007", 1), ("a", 2), ("x/y='z'%\\ {*}", 3), ("", 4)]
    table.append(rows(*edge_case_rows), "first")
    table.append(rows(*edge_case_rows), "first")
    assert content(table) == sorted([("a", 0), *edge_case_rows])
    assert collect_sorted_values(
        spark.sql(f"SELECT n FROM {table.name} WHERE part = '007'"), "n"
    ) == [1]


def test_supports_concurrent_appends(table, rows):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda n: table.append(rows(("a", n), ("b", n)), f"writer-{n}"),
                range(4),
            )
        )
    assert content(table) == [(part, n) for part in "ab" for n in range(4)]


@pytest.mark.parametrize("stop_at", [".draft", "part=b"])
def test_retry_completes_interrupted_append(table, rows, monkeypatch, stop_at):
    original_move = Folder.move

    def failing_move(folder, name, new_name):
        if stop_at in name:
            raise SimulatedCrash
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", failing_move)
        table.append(rows(("a", 1), ("b", 2)), "batch")
    table.append(rows(("a", 1), ("b", 2)), "batch")
    assert content(table) == [("a", 1), ("b", 2)]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(table, rows):
    table.append(rows(("a", 1), ("b", 1)))
    unaffected_files = [name for name in table.read().inputFiles() if "part=b" in name]
    for _ in range(2):
        table.merge(rows(("a", 10), ("c", 5)), added_up, "batch")
    assert content(table) == [("a", 11), ("b", 1), ("c", 5)]
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_rewrite_recovers_from_crash_after_deleting_old_files(table, rows, monkeypatch):
    def clear_partition_and_crash(self, staged, receipt):
        self._clear("a")
        raise SimulatedCrash

    table.append(rows(("a", 1), ("b", 1)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_apply", clear_partition_and_crash)
        table.merge(rows(("a", 10)), added_up, "batch")
    assert content(table) == [("b", 1)]
    with pytest.raises(TableError, match="unfinished rewrite"):
        table.append(rows(("a", 1000)), "append")
    table.append(rows(("b", 2)))
    table.merge(rows(("a", 10)), added_up, "batch")
    table.append(rows(("a", 1000)), "append")
    table.merge(rows(("a", 100)), added_up, "next batch")
    assert content(table) == [("a", 1111), ("b", 1), ("b", 2)]


def test_replace_all_clears_in_scope_partitions_missing_from_new_data(table, rows):
    table.append(rows(("a", 1), ("b", 1), ("c", 1)))
    table.replace_all(rows(("a", 2)), scope=F.col("part") < "c")
    assert content(table) == [("a", 2), ("c", 1)]
    table.replace_all(rows())
    assert content(table) == []


def test_publish_is_idempotent_per_writer(spark, tmp_path):
    def publish_messages(writer, *message_ids):
        messages = create_literal_df(
            spark, [message(n, 0, b"x") for n in message_ids], ENVELOPE_SCHEMA
        )
        publish(messages, str(tmp_path), writer)

    publish_messages("north", 1, 2)
    publish_messages("south", 3)
    publish_messages("north", 1, 2)
    assert collect_sorted_values(spark.read.parquet(str(tmp_path)), "message_id") == [
        1,
        2,
        3,
    ]
    with pytest.raises(ValueError, match="envelope"):
        publish(spark.range(1), str(tmp_path))
