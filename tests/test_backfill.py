"""Test that a backfill shuffles readings once, unless that would change a verdict or cause skew."""

import re

import pytest

from kerbline.plans.scratch import materialise
from kerbline.radar.passes import compute_verdicts
from kerbline.radar.readings import parse_readings
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table
from kerbline.warehouse import backfill
from tests.support.building import START, append_table_file, make_reading
from tests.support.comparing import assert_same_rows, collect_rows

# All messages here, including the malformed ones, are synthetic test data.
READINGS = [
    make_reading(n, 7 * n, f"car{n // 5}", 30 + n % 23, f"R{n // 50}")
    for n in range(500)
]
EDGE_CASE_READINGS = [
    *READINGS[:20],
    make_reading(1, 7, "other car", 50, "R0"),
    make_reading(600, 1, "no radar", 50, None),
    make_reading(600, 1, "no radar", 50, None, delay=9000),
    make_reading(601, 2, "no radar", 20, None),
    make_reading(602, 3, "no time", 50) | {"event_time": None},
    make_reading(603, 4, "no payload", 50) | {"payload": None},
    make_reading(604, 5, "no id", 50) | {"message_id": None},
    make_reading(604, 5, "no id", 50) | {"message_id": None},
    make_reading(605, 6, "", 50),
]


@pytest.fixture
def backfilled(spark, tmp_path, monkeypatch, capsys):
    """Provide a backfill runner that returns messages, verdicts and the plan split at shuffles."""

    def explain_and_materialise(df):
        capsys.readouterr()
        df.explain()
        return materialise(df)

    def run_backfill(records: list[dict]):
        append_table_file(tmp_path, "telemetry_messages", records)
        messages = read_table(spark, str(tmp_path), "telemetry_messages")
        table = scratch_table(spark, "daily", backfill.DAILY_VERDICTS_TABLE)
        backfill.backfill(messages, table.name, START.date(), START.date())
        return (
            messages,
            table.read().drop("pass_date"),
            capsys.readouterr().out.split("Exchange"),
        )

    monkeypatch.setattr(backfill, "materialise", explain_and_materialise)
    return run_backfill


@pytest.mark.parametrize(
    "records", [READINGS + EDGE_CASE_READINGS, []], ids=["odd rows", "no rows"]
)
def test_deduplicates_and_aggregates_with_one_shuffle_and_sort(backfilled, records):
    messages, verdicts, stages = backfilled(records)
    expected_df = compute_verdicts(
        parse_readings(messages.filter("event_time IS NOT NULL"))
    )
    assert_same_rows(
        collect_rows(verdicts), collect_rows(expected_df.select(verdicts.columns))
    )
    assert len(stages) == 3 and stages[1].count("Sort [") == 1


@pytest.mark.parametrize(
    "extra, readings",
    [
        ([make_reading(900, 0, "hot", 50)] * 125, 1),
        ([make_reading(900 + n, 0, "hot", 50) for n in range(125)], 125),
        ([make_reading(900, seconds, "hot", 50) for seconds in (14, 16, 900)], 1),
        (
            [
                make_reading(900, seconds, "hot", 50) | {"message_id": None}
                for seconds in (0, 900)
            ],
            1,
        ),
    ],
    ids=["flood of copies", "stuck clock", "an id at several times", "no ids"],
)
def test_deduplicates_by_id_first_on_skew_or_conflicting_ids(
    backfilled, extra, readings
):
    _, verdicts, stages = backfilled(READINGS + extra)
    assert [
        row.readings for row in verdicts.filter("vehicle_id = 'hot'").collect()
    ] == [readings]
    assert re.search(r"HashAggregate\(keys=\[message_id.*partial_first", stages[-1])
