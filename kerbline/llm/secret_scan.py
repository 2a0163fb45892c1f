"""Incrementally scan file versions for secrets in pure Spark SQL, deduplicating by content.

A *blob* is a text identified by its SHA-256. The *ledger* is a Parquet folder that records which
rule versions have been applied to each blob, and their findings. A scan processes only the
(blob, rule) pairs missing from the ledger, so new commits and changed rules need no full rescan.
The ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.documents import text_or_empty
from kerbline.plans.scratch import materialise
from kerbline.plans.sizing import fits_broadcast
from kerbline.storage import Folder

_BROADCAST_BLOB_BYTES = 128

_FINDING_SCHEMA = "struct<start: long, end: long, rule: long>"
_LEDGER_SCHEMA = f"blob binary, rules array<long>, findings array<{_FINDING_SCHEMA}>"


@dataclass(frozen=True)
class Rule:
    """A rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported if its capture ``group`` has at
    least ``min_length`` characters; a rejected match still consumes its text. Texts that do not
    contain the literal ``hint`` are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return int.from_bytes(
            sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


GENERIC_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", hint="PRIVATE KEY"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", hint="_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hint="://"),
)


class BlobLedger:
    """An append-only ledger of scan results, stored in a folder that is created if missing.

    Each entry records a scan together with its findings, so an interrupted run only has to redo
    work, and concurrent runs at worst write duplicate entries.
    """

    def __init__(self, folder: Folder):
        folder.make()
        self._folder = folder

    def entries(self) -> DataFrame:
        return self._folder.spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.path)

    def scan(
        self,
        file_versions: DataFrame,
        rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
        path_columns: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``path_columns`` of every row, with the ``spans`` found in its ``text``.

        A span has a ``kind``, ``start`` and ``end``, as 0-based code point offsets, end exclusive.
        Spans are sorted by start and then by rule order. Spans from different rules may overlap.

        Each input row produces one output row, even if it is a duplicate or its path is null. Null
        text is treated as empty. Other columns are ignored, and empty input gives empty output.
        """
        rules = list(dict.fromkeys(rules))
        blob_hash = F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
        paths = materialise(
            file_versions.select(F.struct(*path_columns).alias("path"), blob_hash)
        )
        pending = materialise(self._pending(paths, rules))
        if pending_count := pending.count():
            texts = file_versions.select(blob_hash, text_or_empty().alias("text"))
            # When most blobs are already scanned, filter out their texts before the shuffle.
            if 2 * pending_count <= paths.count() and fits_broadcast(
                pending, _BROADCAST_BLOB_BYTES
            ):
                texts = texts.join(F.broadcast(pending), "blob", "left_semi")
            entries = _scan_blobs(
                _deduplicate_blobs(texts).join(pending, "blob"), rules
            )
            entries.write.mode("append").parquet(self._folder.path)
        spans = F.coalesce("spans", F.array()).alias("spans")
        return paths.join(materialise(self._spans(rules)), "blob", "left").select(
            "path.*", spans
        )

    def _pending(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the blobs that need scanning, each with the ``rules`` not yet applied to it."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("met"))
        )
        missing_rules = F.array_except(_versions(rules), F.coalesce("met", F.array()))
        blobs = paths.select("blob").distinct().join(applied_rules, "blob", "left")
        return blobs.select("blob", missing_rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the spans found by the given rule versions, for each blob that has any."""
        findings = self.entries().select("blob", F.inline("findings"))
        ranked_findings = findings.withColumn(
            "rank", F.array_position(_versions(rules), F.col("rule"))
        )
        kinds = F.lit([rule.kind for rule in rules])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
            lambda span: F.struct(
                kinds[span["rank"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return (
            ranked_findings.filter("rank > 0").groupBy("blob").agg(spans.alias("spans"))
        )


def _versions(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version).cast("long") for rule in rules))


def _deduplicate_blobs(texts: DataFrame) -> DataFrame:
    """Keep one row per blob. Duplicates are dropped within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("blob").orderBy("blob"))
    return texts.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rules in its ``rules`` column, without another shuffle."""
    matches = blobs.select(
        "blob", "rules", F.inline_outer(F.concat(*map(_find_rule_matches, rules)))
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    finding = F.struct((F.col("end") - F.col("length")).alias("start"), "end", "rule")
    return (
        matches.withColumn("end", end_offset)
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("counts"), finding)).alias("findings"))
    )


def _find_rule_matches(rule: Rule) -> Column:
    """Return each match's length and preceding gap, whose running total gives the match offsets."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    matches = F.transform(
        segments,
        lambda segment, index: F.struct(
            F.lit(rule.version).cast("long").alias("rule"),
            index.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["value"]) >= rule.min_length).alias("counts"),
        ),
    )
    should_scan = F.array_contains("rules", rule.version) & text.contains(rule.hint)
    return F.when(should_scan & text.rlike(rule.pattern), matches).otherwise(F.array())
