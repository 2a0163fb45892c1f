"""Test the secret scanner against a Python regex reference. All credentials are fake."""

import re
from hashlib import sha256

from kerbline.llm import queries
from kerbline.llm.secret_scan import BlobLedger, Rule
from kerbline.storage import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, make_document, table
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

_KEYWORD = "(password|passwd|secret|token|api_?key)"
_ASSIGNMENT = _KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}

TEXTS = [
    '😀é PassWord\' = "0123456789abcdef0" and API_KEY:short',
    "token=secret: hidden-by-the-failed-match secret=found.after.all",
    f"AKIA{'X' * 13} AKIAAKIA{'X' * 10} {'a' * 15} {'b' * 16}",
    "toKen=not-an-ascii-keyword",
    f"{'c' * 16} " * 5000 + "d" * 200_000,
]


def compute_expected_scan_result(row: dict) -> dict:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in pattern.finditer(row["text"] or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {f"n_{kind}": sum(span[2] == kind for span in spans) for kind in PATTERNS}
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": sha256(serialised_spans.encode()).hexdigest(),
    }


def test_matches_python_regex_on_edge_cases_and_sample_data(
    spark, sample_data, tmp_path
):
    rows = EDGE_CASE_ROWS + [make_document(n, text) for n, text in enumerate(TEXTS * 2)]
    for data_dir in (
        write_data_dir(tmp_path, documents=table(spark, rows)),
        sample_data,
    ):
        documents = collect_rows(spark.read.parquet(f"{data_dir}/documents.parquet"))
        actual = collect_rows(queries.document_secrets(spark, data_dir).drop("spans"))
        assert_same_rows(
            actual, [compute_expected_scan_result(row) for row in documents]
        )


def test_detects_known_secret_formats_at_correct_offsets(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 10,
        "jwt": f"eyJ{'X' * 8}.eyJ{'Y' * 8}.{'Z' * 8}",
        "url_password": "nobody:nothing",
    }
    text = "é {} {} {} {} db://{}@example:1/ http://example:80/a@b".format(
        *secrets.values()
    )
    (row,) = collect_rows(
        BlobLedger(Folder(spark, str(tmp_path))).scan(
            table(spark, [make_document(1, text)])
        )
    )
    assert {
        span["kind"]: text[span["start"] : span["end"]] for span in row["spans"]
    } == secrets


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = BlobLedger(Folder(spark, str(tmp_path)))
    digit_rule = Rule("n", "[0-9]+")
    letter_rule = Rule("x", "x+")
    strict_digit_rule = Rule("n", "[0-9]{2,}")

    def run_scan(texts: list[str], *rules: Rule) -> tuple[list, int]:
        result_df = ledger.scan(
            table(spark, [make_document(n, text) for n, text in enumerate(texts)]),
            rules,
        )
        kinds_by_doc = collect_sorted_values(result_df, "doc_id", "spans.kind")
        pairs_scanned = sum(map(len, collect_sorted_values(ledger.entries(), "rules")))
        return ["".join(kinds) for _, kinds in kinds_by_doc], pairs_scanned

    assert run_scan([], digit_rule) == ([], 0)
    assert run_scan(["1 x", "1 x", "-"], digit_rule) == (["n", "n", ""], 2)
    assert run_scan(["22", "-", "1 x"], digit_rule) == (["n", "", "n"], 3)
    assert run_scan(["22", "1 x"], digit_rule, letter_rule) == (["n", "nx"], 5)
    assert run_scan(["22", "1 x"], strict_digit_rule, letter_rule) == (["n", "x"], 7)
    assert run_scan(["1 x"], digit_rule) == (["n"], 7)
