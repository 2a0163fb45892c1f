"""Audit the replicas of web archives with Merkle trees.

Each archive is read once by a single task, which hashes its records and successively wider offset
ranges. Tasks emit hashes rather than content. The audit compares the roots and descends only into
mismatched nodes, so its joins scale with the amount of corruption rather than the collection size.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.warc import split_records
from kerbline.plans.scratch import materialise, create_scratch_dir
from kerbline.storage import Folder

# The number of low offset bits ignored when grouping records into nodes at each level: single
# records, 64 KiB, 1 MiB, 16 MiB and the whole archive.
_LEVEL_BITS = (0, 16, 20, 24, 63)
_ROOT_LEVEL = len(_LEVEL_BITS) - 1

_NODE_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "level": pa.int32(),
        "branch": pa.int64(),
        "digest": pa.binary(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Recursively read the WARC files in each replica's folder, identified by relative path.

    Spark reads each file whole, so none may exceed 2 GB; the standard recommends 1 GB.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )

    def read_replica(name: str, folder: str) -> DataFrame:
        depth = len([part for part in Folder(spark, folder).path.split("/") if part])
        relative_path = F.regexp_replace("path", f"^([^/]+/+){{{depth}}}", "")
        files = reader.load(folder)
        return files.select(
            F.lit(name).alias("replica"), relative_path.alias("archive"), "content"
        )

    return reduce(DataFrame.union, (read_replica(*item) for item in folders.items()))


def build_merkle_trees(archives: DataFrame, path: str | None = None) -> DataFrame:
    """Write a Merkle tree of ``content`` per ``replica`` and ``archive``, and return the nodes.

    Nodes are partitioned by level and written to ``path`` if given, which must not exist. A stored
    tree can be used in place of its replica in later audits. Null content is treated as an empty
    archive and a null archive name as an empty string. Other columns are ignored.
    """
    spark = archives.sparkSession
    path = path or f"{create_scratch_dir(spark, 'trees')}/nodes"
    normalised_df = archives.select(
        "replica", F.coalesce("archive", F.lit("")).alias("archive"), "content"
    )
    nodes = normalised_df.mapInArrow(_hash_archives, from_arrow_schema(_NODE_SCHEMA))
    nodes.write.partitionBy("level").parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def audit_replicas(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare the trees of ``replicas``, listed most trusted first, and locate their differences.

    Returns ``replica``, ``archive``, ``finding``, ``offset``, ``length``, ``record_id`` and
    ``target_uri``. The canonical version of a record is the one held by the most replicas, with
    ties broken by trust. The findings are:

    - ``intact``: all replicas have the same root for this archive;
    - ``unreadable``: bytes that do not parse as a record, or fail their checksum;
    - ``altered``: a readable record that differs from the canonical version;
    - ``missing``: an absent record that at least half of the replicas hold, at its offset there;
    - ``extra``: a record that fewer than half of the replicas hold;
    - ``moved``: the byte range of valid records at different offsets, reported once per archive.

    If a replica lacks an archive, each record is reported as missing. Duplicate trees count once,
    trees of unlisted or null replicas are ignored, and empty input produces an empty result.
    """
    trees = trees.where(F.col("replica").isin(*replicas))
    candidates = roots = trees.where(F.col("level") == _ROOT_LEVEL)
    mismatches = mismatched_archives = _find_mismatched_branches(roots, len(replicas))
    for level in reversed(range(_ROOT_LEVEL)):
        parent = F.shiftright("branch", _LEVEL_BITS[level + 1] - _LEVEL_BITS[level])
        children = trees.where(F.col("level") == level).withColumn("parent", parent)
        candidates = children.join(
            mismatches.toDF("archive", "parent"), ["archive", "parent"], "semi"
        )
        mismatches = _find_mismatched_branches(candidates, len(replicas))
    records = materialise(
        candidates.join(mismatches, ["archive", "branch"], "semi").distinct()
    )

    intact_roots = roots.join(mismatched_archives, "archive", "anti").distinct()
    record_findings = materialise(_compare_records(records.where("readable"), replicas))
    findings = [
        intact_roots.withColumn("finding", F.lit("intact")),
        records.where(~F.col("readable")).withColumn("finding", F.lit("unreadable")),
        record_findings.where("finding != 'moved'"),
        record_findings.where("finding = 'moved'")
        .groupBy("replica", "archive", "finding")
        .agg(
            F.min("offset").alias("offset"),
            F.expr("max(offset + length) - min(offset) length"),
        ),
    ]
    all_findings = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), findings
    )
    return all_findings.select(
        "replica", "archive", "finding", "offset", "length", "record_id", "target_uri"
    )


def _hash_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for replica, archive, content in zip(*batch.columns):
            keys = {"replica": replica.as_py(), "archive": archive.as_py()}
            archive_bytes = memoryview(content.as_buffer() or b"").cast("B")
            yield pa.RecordBatch.from_pylist(
                [keys | node for node in _build_tree_nodes(archive_bytes)], _NODE_SCHEMA
            )


def _build_tree_nodes(archive_bytes: memoryview) -> Iterator[dict]:
    """Yield the nodes bottom-up. Each parent hashes its children's branch indices and digests."""
    nodes = [
        record._asdict()
        | {
            "level": 0,
            "branch": record.offset,
            "digest": sha256(
                archive_bytes[record.offset : record.offset + record.length]
            ).digest(),
        }
        for record in split_records(archive_bytes)
    ]
    for level, (child_bits, parent_bits) in enumerate(pairwise(_LEVEL_BITS), start=1):
        yield from nodes
        nodes_by_parent = groupby(
            nodes, lambda node: node["branch"] >> parent_bits - child_bits
        )
        nodes = [
            _build_parent_node(level, branch, list(children))
            for branch, children in nodes_by_parent
        ]
    yield from nodes or [_build_parent_node(_ROOT_LEVEL, 0, [])]


def _build_parent_node(level: int, branch: int, children: list[dict]) -> dict:
    parts = (child["branch"].to_bytes(8) + child["digest"] for child in children)
    return {
        "level": level,
        "branch": branch,
        "digest": sha256(bytes([level]) + b"".join(parts)).digest(),
        "offset": children[0]["offset"] if children else 0,
        "length": sum(child["length"] for child in children),
    }


def _find_mismatched_branches(nodes: DataFrame, replica_count: int) -> DataFrame:
    """Return the branches that are missing from a replica or whose digests differ."""
    branch_stats = nodes.groupBy("archive", "branch").agg(
        F.size(F.collect_set("replica")).alias("holders"),
        F.size(F.collect_set("digest")).alias("digests"),
    )
    is_mismatched = (F.col("holders") < replica_count) | (F.col("digests") > 1)
    return materialise(branch_stats.where(is_mismatched).select("archive", "branch"))


def _compare_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Match records across replicas by id, at any offset, and classify them by majority vote."""
    record_key = F.coalesce("record_id", F.hex("digest"))
    occurrence = F.row_number().over(
        Window.partitionBy("archive", record_key, "replica").orderBy("offset", "digest")
    )
    trust = -F.array_position(F.lit(list(replicas)), F.col("replica"))
    copy = F.struct(
        trust.alias("trust"), "replica", "digest", "offset", "length", "target_uri"
    )
    matched_records = (
        records.withColumns({"identity": record_key, "occurrence": occurrence})
        .groupBy("archive", "identity", "occurrence", "record_id")
        .agg(F.collect_list(copy).alias("copies"))
    )

    def count_votes(copy: Column, field: str) -> Column:
        return F.size(
            F.filter("copies", lambda other: other[field] == copy[field])
        ).alias(field)

    scored_copies = F.transform(
        "copies",
        lambda copy: F.struct(
            count_votes(copy, "digest"), count_votes(copy, "offset"), copy.alias("copy")
        ),
    )
    replica_copy = F.get(
        F.filter("copies", lambda copy: copy["replica"] == F.col("replica")), 0
    )
    actual, canonical = F.col("own"), F.col("right")
    has_quorum = F.size("copies") * 2 >= len(replicas)
    finding = (
        F.when(actual.isNull(), F.when(has_quorum, "missing"))
        .when(~has_quorum, "extra")
        .when(actual["digest"] != canonical["digest"], "altered")
        .when(actual["offset"] != canonical["offset"], "moved")
    )
    output_cols = {
        name: F.coalesce(actual, canonical)[name]
        for name in ("offset", "length", "target_uri")
    }
    return (
        matched_records.withColumn("right", F.array_max(scored_copies)["copy"])
        .withColumn("replica", F.explode(F.lit(list(replicas))))
        .withColumn("own", replica_copy)
        .withColumns({"finding": finding, **output_cols})
        .select("replica", "archive", "finding", "record_id", *output_cols)
    )
