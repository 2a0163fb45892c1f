"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kerbline.plates import queries as plates
from kerbline.plates.reviews import sample_unreviewed_tickets
from kerbline.plates.sql import UNREVIEWED_TICKETS
from kerbline.reports import queries as reports
from kerbline.reports import sql as reports_sql
from kerbline.reports import vehicle_counts
from kerbline.sinks.tables import scratch_table
from kerbline.sources.dataset import read_table
from kerbline.text import queries as text
from kerbline.text.sql import DOCUMENT_WORDS
from kerbline.warehouse.history import load_history
from tests.support.comparing import (
    collect_rows,
    run_reference_sql,
    collect_sorted_values,
)


def index_by_key(rows: list[dict], *key_columns: str) -> dict:
    by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def assert_close_counts(
    estimated: dict, exact: dict, column: str, scale_column: str
) -> None:
    """Assert that 95% of errors are within 5% of ``scale_column`` and all are within 15%.

    An absolute error of up to two is always allowed.
    """
    assert estimated.keys() == exact.keys()
    errors = np.array(
        [abs(estimated[key][column] - row[column]) for key, row in exact.items()]
    )
    sizes = np.array([row[scale_column] for row in exact.values()])
    assert np.mean(errors <= np.maximum(2, 0.05 * sizes)) >= 0.95
    assert np.all(errors <= np.maximum(2, 0.15 * sizes))


def test_distinct_vehicles(spark, any_data):
    key_columns = ("radar_id", "week_start")
    estimated = index_by_key(
        collect_rows(reports.approx_distinct_vehicles(spark, any_data)), *key_columns
    )
    exact = index_by_key(
        run_reference_sql(reports_sql.EXACT_DISTINCT_VEHICLES, any_data), *key_columns
    )
    assert_close_counts(estimated, exact, "vehicles", "vehicles")


def test_shared_vehicles(spark, any_data):
    estimated = index_by_key(
        collect_rows(reports.approx_shared_vehicles(spark, any_data)),
        "radar_a",
        "radar_b",
    )
    exact = index_by_key(
        run_reference_sql(reports_sql.EXACT_SHARED_VEHICLES, any_data),
        "radar_a",
        "radar_b",
    )
    for column in ("shared_vehicles", "either_vehicles"):
        assert_close_counts(estimated, exact, column, "either_vehicles")


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    def make_sightings(radar_id: str, start: int, end: int):
        return spark.range(start, end).select(
            F.lit(radar_id).alias("radar_id"),
            F.col("id").cast("string").alias("vehicle_id"),
            F.timestamp_seconds(F.lit(0)).alias("event_time"),
        )

    batches = [make_sightings("a", 0, 200_000), make_sightings("b", 150_000, 300_000)]
    table = scratch_table(spark, "sketches", vehicle_counts.VEHICLE_SKETCHES_TABLE)
    for batch_df in [*batches, batches[0]]:
        vehicle_counts.store_weekly_sketches(batch_df, table.name)
    assert [
        len(sketch) < 5000 for sketch in collect_sorted_values(table.read(), "sketch")
    ] == [True, True]
    total_vehicles = max(
        collect_sorted_values(
            vehicle_counts.estimate_distinct_vehicles(table.read()), "vehicles"
        )
    )
    (pair,) = collect_rows(vehicle_counts.shared_vehicles(batches[0].union(batches[1])))
    estimates = [total_vehicles, pair["either_vehicles"], pair["shared_vehicles"]]
    assert np.allclose(
        estimates, [300_000, 300_000, 50_000], rtol=0, atol=0.05 * 300_000
    )


def test_hourly_speed_percentiles(spark, any_data):
    key_columns = ("radar_id", "hour_of_day")
    estimated = index_by_key(
        collect_rows(reports.approx_speed_percentiles(spark, any_data)), *key_columns
    )
    exact = index_by_key(
        run_reference_sql(reports_sql.HOURLY_SPEEDS, any_data), *key_columns
    )
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        speeds = np.array(exact[group]["speeds"])
        assert row["readings"] == len(speeds) and row["p50"] <= row["p85"]
        for estimate, quantile in ((row["p50"], 0.5), (row["p85"], 0.85)):
            assert np.mean(speeds < estimate) <= quantile + 0.02
            assert np.mean(speeds <= estimate) >= quantile - 0.02


def test_frequent_words(spark, any_data):
    exact = Counter(row["word"] for row in run_reference_sql(DOCUMENT_WORDS, any_data))
    estimated = dict(
        collect_sorted_values(
            text.frequent_words(spark, any_data), "word", "occurrences"
        )
    )
    threshold = exact.total() / 1000
    assert {
        word for word, count in exact.items() if count > threshold
    } <= estimated.keys()
    for word, estimate in estimated.items():
        assert (
            exact[word] >= threshold / 2
            and abs(estimate - exact[word]) <= threshold / 2
        )


def test_review_sample_is_unbiased_and_has_expected_size(spark, any_data):
    eligible = sorted(
        run_reference_sql(UNREVIEWED_TICKETS, any_data),
        key=lambda row: row["verdict_id"],
    )
    sampled = collect_rows(plates.ticket_review_sample(spark, any_data))
    assert len(index_by_key(sampled, "verdict_id")) == len(sampled)
    assert Counter(row["radar_id"] for row in sampled) == {
        row["radar_id"]: min(5, row["eligible"]) for row in eligible
    }
    ranks = [
        [e for e in eligible if e["radar_id"] == row["radar_id"]].index(row)
        for row in sampled
    ]
    relative_ranks = [
        (rank + 0.5) / row["eligible"] for rank, row in zip(ranks, sampled)
    ]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(sampled))


def test_review_sample_depends_on_seed_but_not_row_order(spark, awkward_data):
    history = load_history(spark, awkward_data)
    reviews = read_table(spark, awkward_data, "plate_reviews")

    def sample_verdict_ids(df, seed):
        return collect_sorted_values(
            sample_unreviewed_tickets(df, reviews, per_radar=2, seed=seed), "verdict_id"
        )

    assert (
        sample_verdict_ids(history, 1)
        == sample_verdict_ids(history.repartition(5, "event_time"), 1)
        != sample_verdict_ids(history, 2)
    )
