"""Tests for operators that bucket hot keys by time or value, against brute force on random rows."""

import math
import random
from functools import reduce
from itertools import pairwise, permutations
from operator import add

import pytest
from pyspark.sql import functions as F

from kerbline.functions.clock import SECOND
from kerbline.operators import sequences
from kerbline.operators.joins import join_points_to_intervals
from kerbline.operators.quantiles import exact_percentiles
from kerbline.operators.sessions import Measure, sessions, with_session_measures
from kerbline.radar.passes import compute_verdicts
from kerbline.sources.literals import create_literal_df
from tests.support.building import START, at
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

KEYS = ["hot"] * 6 + ["a", "b", None]
ORDER_COLUMNS = ["event_time", "id"]


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return random rows with whole-second timestamps around the Unix epoch, with many ties."""
    rng = random.Random(5)
    return [
        {
            "key": rng.choice(KEYS),
            "id": row_id,
            "event_time": at(rng.randrange(-300, 300) - START.timestamp()),
            "value": rng.randrange(-50, 50),
        }
        for row_id in range(400)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return create_literal_df(
        spark, records, "key string, id bigint, event_time timestamp, value bigint"
    )


def in_order(records: list[dict]) -> list[list[dict]]:
    sorted_rows = sorted(records, key=lambda row: (row["event_time"], row["id"]))
    return [[row for row in sorted_rows if row["key"] == key] for key in set(KEYS)]


def sessionise(records: list[dict], gap) -> list[list[dict]]:
    session_rows = []
    for rows in in_order(records):
        session_rows.append(rows[:1])
        for prev_row, row in pairwise(rows):
            if row["event_time"] - prev_row["event_time"] >= gap:
                session_rows.append([])
            session_rows[-1].append(row)
    return session_rows


@pytest.mark.parametrize("gap", [SECOND, 4 * SECOND, 1000 * SECOND])
def test_sessions_match_brute_force(table, records, gap):
    measures = {"total": Measure(F.sum, F.col("value"))}
    session_totals = [
        (session, sum(row["value"] for row in session))
        for session in sessionise(records, gap)
    ]
    expected = [
        {
            "key": session[0]["key"],
            "first_time": session[0]["event_time"],
            "last_time": session[-1]["event_time"],
        }
        | {"total": total}
        for session, total in session_totals
    ]
    assert_same_rows(collect_rows(sessions(table, ["key"], gap, measures)), expected)
    row_totals = collect_sorted_values(
        with_session_measures(table, ["key"], gap, measures), "id", "total"
    )
    assert row_totals == sorted(
        (row["id"], total) for session, total in session_totals for row in session
    )


@pytest.mark.parametrize("within", [None, 3 * SECOND])
@pytest.mark.parametrize("span", [None, SECOND, 50 * SECOND])
def test_previous_row_is_found_across_time_buckets_of_any_size(
    table, records, within, span
):
    result_df = sequences.with_previous_row(table, ["key"], ORDER_COLUMNS, within, span)
    assert sorted(
        (row["id"], row["previous"]["id"]) for row in collect_rows(result_df)
    ) == sorted(
        (row["id"], prev_row["id"])
        for rows in in_order(records)
        for prev_row, row in pairwise(rows)
        if within is None or row["event_time"] - prev_row["event_time"] < within
    )


@pytest.mark.parametrize("strictly", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_totals_accumulate_across_time_buckets(
    table, records, strictly, backwards
):
    def is_in_frame(row, other):
        if other["event_time"] == row["event_time"]:
            return not strictly
        return (other["event_time"] > row["event_time"]) == backwards

    expected = {}
    for row in records:
        values = [
            o["value"]
            for o in records
            if o["key"] == row["key"] and is_in_frame(row, o)
        ]
        expected[row["id"]] = sum(values) if values else None
    result_df = sequences.with_running_aggregate(
        table,
        ["key"],
        "event_time",
        "value",
        F.sum,
        "total",
        strictly,
        backwards,
        20 * SECOND,
    )
    assert collect_sorted_values(result_df, "id", "total") == sorted(expected.items())


def test_rolling_counts_exclude_window_start(table, records):
    window_duration = 10 * SECOND
    expected = {
        (row["key"], row["event_time"]): sum(
            row["event_time"] - window_duration
            < other["event_time"]
            <= row["event_time"]
            for other in rows
        )
        for rows in in_order(records)
        for row in rows
    }
    counts = collect_rows(
        sequences.compute_rolling_counts(table, ["key"], "event_time", window_duration)
    )
    assert {(row["key"], row["at"]): row["recent"] for row in counts} == expected


@pytest.mark.parametrize("step_rows", [60, 1000])
def test_throttle_result_is_independent_of_step_size(table, records, step_rows):
    min_interval, expected = 40 * SECOND, []
    for rows in in_order(records):
        expected.append(rows[0])
        for row in rows:
            if row["event_time"] - expected[-1]["event_time"] >= min_interval:
                expected.append(row)
    throttled_df = sequences.throttle(
        table, ["key"], "event_time", min_interval, step_rows
    )
    assert collect_sorted_values(throttled_df, "id") == sorted(
        row["id"] for row in expected
    )


def test_range_join_matches_points_to_containing_intervals(spark, table, records):
    intervals = [
        (r["key"], r["id"], r["event_time"], r["event_time"] + 25 * SECOND)
        for r in records[:40]
    ]
    intervals_df = create_literal_df(
        spark, intervals, "key string, span bigint, start timestamp, end timestamp"
    )
    joined_df = join_points_to_intervals(
        intervals_df,
        table,
        ["key"],
        ("start", "end"),
        "event_time",
        10 * SECOND,
        "inner",
    )
    assert collect_sorted_values(joined_df, "span", "id") == sorted(
        (interval_id, row["id"])
        for key, interval_id, start, end in intervals
        for row in records
        if key is not None and row["key"] == key and start <= row["event_time"] < end
    )


def test_percentiles_are_exact_at_any_magnitude(spark):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "equal": [5.0] * 20,
        "one bin": [40 + rng.random() * 1e-6 for _ in range(100)],
        None: [
            rng.choice([-1, 0, 1]) * 10.0 ** rng.randrange(-300, 300)
            for _ in range(333)
        ],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 85, 100)}
    df = create_literal_df(spark, pairs, "key string, value double")
    actual = {
        row.pop("key"): row
        for row in collect_rows(exact_percentiles(df, ["key"], "value", percentiles))
    }
    assert actual == {
        key: {"count": len(values)}
        | {
            name: sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for name, p in percentiles.items()
        }
        for key, values in groups.items()
    }


def test_avg_speed_at_limit_is_independent_of_summation_order(spark):
    speeds = [39.9, 40.1, 33.3, 46.7, 0.7, 79.3]
    assert len({reduce(add, permutation) for permutation in permutations(speeds)}) > 1
    records = [
        ("R1", str(vehicle_id), at(i), i, speed, 0, 0)
        for vehicle_id, permutation in enumerate(permutations(speeds))
        for i, speed in enumerate(permutation)
    ]
    schema = (
        "radar_id string, vehicle_id string, event_time timestamp, message_id bigint, "
        "speed double, lat double, lon double"
    )
    verdicts_df = compute_verdicts(create_literal_df(spark, records, schema))
    assert set(collect_sorted_values(verdicts_df, "avg_speed")) == {
        math.fsum(speeds) / len(speeds)
    }
