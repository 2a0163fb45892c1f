"""Tests for ML model quality on held-out data and for data leakage."""

import random
import string
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbline.functions.clock import WEEK, utc_midnight
from kerbline.learning import (
    driving_styles,
    early_warning,
    misreads,
    plate_reader,
    traffic,
)
from kerbline.learning import queries as learning
from kerbline.radar.readings import parse_readings
from kerbline.radar.sql import PASSES
from kerbline.sources.dataset import SCHEMAS, read_table
from kerbline.sources.literals import create_literal_df
from kerbline.vision.sql import PHOTO_TEXTS
from kerbline.warehouse.history import load_history
from kerbline.warehouse.sql import REVIEWED_TICKETS, VERDICTS
from tests.support.building import at, render_image, photo, make_reading
from tests.support.comparing import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    collect_sorted_values,
)

PASS_KEY = ["radar_id", "vehicle_id", "pass_start"]


def join_ground_truth(
    result_df, sql: str, data_dir: str, join_keys: list[str]
) -> pd.DataFrame:
    """Join predictions to the ground truth, asserting that both have exactly the same keys."""
    predictions = pd.DataFrame(collect_rows(result_df))
    ground_truth = pd.DataFrame(run_reference_sql(sql, data_dir))
    joined = predictions.merge(ground_truth, on=join_keys, validate="one_to_one")
    assert len(joined) == len(predictions) == len(ground_truth)
    return joined


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_plate_reader_matches_manual_reviews_on_held_out_photos(spark, sample_data):
    labels_sql = f"""WITH {REVIEWED_TICKETS}, {PHOTO_TEXTS}
        SELECT photo_id, reviewed_plate FROM vehicle_photos JOIN readable USING (photo_id)
        LEFT JOIN reviews USING (image_url) WHERE captured_at >= '2025-03-12'"""
    result_df = learning.train_plate_reader(spark, sample_data)
    photos = join_ground_truth(result_df, labels_sql, sample_data, ["photo_id"])
    assert photos.plate.dropna().str.fullmatch("[A-Z0-9]+").all()
    labelled = photos.dropna(subset="reviewed_plate")
    assert (labelled.plate == labelled.reviewed_plate).mean() >= 0.7


def test_plate_reader_learns_font_regardless_of_label_separator(spark, tmp_path):
    rng = random.Random(4)
    photos, reviews, expected_plates = [], [], []
    for photo_id in range(260):
        letters = "".join(rng.choices(string.ascii_uppercase, k=3))
        segments = [letters, f"{rng.randrange(10_000):04}"][
            :: rng.choice([1, 1, 1, -1])
        ]
        image_text, label_text = (
            rng.choice(["-", "-", " ", ""]).join(segments) for _ in range(2)
        )
        photos.append(
            photo(photo_id, 0, "v", render_image("UNIT 5521", f"  {image_text}"))
        )
        reviews.append(
            (
                photo_id,
                f"photos/{photo_id}",
                at(0),
                label_text.lower(),
                {"band": 1, "cell": 2},
            )
        )
        expected_plates.append((photo_id, "".join(segments)))
    photos += [
        photo(260, 0, "v", render_image("TAXI")),
        photo(261, 0, "v", b"not an image"),
    ]
    photos_df = create_literal_df(spark, photos, SCHEMAS["vehicle_photos"])
    reviews_df = create_literal_df(spark, reviews, SCHEMAS["plate_reviews"])
    plate_reader.train_plate_reader(
        photos_df.where("photo_id < 200"), reviews_df, str(tmp_path / "model")
    )
    model = plate_reader.load_plate_reader(spark, str(tmp_path / "model"))
    predictions_df = plate_reader.predict_plates(
        photos_df.where("photo_id >= 200"), model
    )
    assert collect_sorted_values(predictions_df, "photo_id", "plate") == [
        *expected_plates[200:],
        (260, None),
    ]


def test_predicts_ticket_from_first_three_readings(spark, sample_data):
    labels_sql = f"""WITH {PASSES}
        SELECT radar_id, vehicle_id, pass_start, is_ticketed,
               avg(is_ticketed::INTEGER) FILTER (pass_start < '2025-03-12') OVER () AS usual_share
        FROM passes WHERE readings >= 3 QUALIFY pass_start >= '2025-03-12'"""
    result_df = learning.early_ticket_prediction(spark, sample_data)
    passes = join_ground_truth(result_df, labels_sql, sample_data, PASS_KEY)
    assert passes.probability.between(0, 1).all()
    assert compute_roc_auc(passes.probability, passes.is_ticketed) >= 0.85
    brier_score, baseline_score = (
        ((passes[column] - passes.is_ticketed) ** 2).mean()
        for column in ("probability", "usual_share")
    )
    assert brier_score <= 0.7 * baseline_score


def test_later_readings_do_not_affect_the_prediction(spark):
    train_passes = {f"past{speed}": (0, [speed] * 5) for speed in range(30, 50)}
    held_out_passes = {
        "brakes": (100, [39, 40, 41, 0, 0]),
        "races": (100, [39, 40, 41, 99]),
    }
    records = [
        (vehicle, start + offset, speed)
        for vehicle, (start, speeds) in (train_passes | held_out_passes).items()
        for offset, speed in enumerate(speeds)
    ]
    messages = [
        make_reading(n, t, vehicle, speed)
        for n, (vehicle, t, speed) in enumerate(records)
    ]
    readings_df = parse_readings(
        create_literal_df(spark, messages, SCHEMAS["telemetry_messages"])
    )
    braking_prob, speeding_prob = collect_sorted_values(
        early_warning.predict_tickets(readings_df, at(50)), "probability"
    )
    assert braking_prob == speeding_prob


def test_misread_plates_have_higher_risk_scores(spark, large_sample_data):
    labels_sql = f"""WITH {REVIEWED_TICKETS}
        SELECT verdict_id, read_plate <> reviewed_plate AS is_misread FROM reviewed
        WHERE read_plate IS NOT NULL AND event_time >= '2025-02-17'"""
    result_df = learning.misread_risk(spark, large_sample_data)
    tickets = join_ground_truth(
        result_df, labels_sql, large_sample_data, ["verdict_id"]
    )
    assert tickets.risk.between(0, 1).all()
    labelled = tickets.dropna(subset="is_misread")
    assert compute_roc_auc(labelled.risk, labelled.is_misread.astype(bool)) >= 0.8


def test_held_out_reviews_do_not_leak_into_misread_risk(spark, sample_data):
    history_df = load_history(spark, sample_data)
    cutoff = utc_midnight(date(2025, 2, 17))
    reviews_df = read_table(spark, sample_data, "plate_reviews")
    train_reviews_df = reviews_df.join(
        history_df.where(F.col("event_time") >= cutoff), "image_url", "left_anti"
    )
    with_held_out, without_held_out = (
        collect_rows(misreads.predict_misread_risk(history_df, df, cutoff))
        for df in (reviews_df, train_reviews_df)
    )
    assert_same_rows(with_held_out, without_held_out)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_data):
    counts_sql = f"""WITH {VERDICTS}
        SELECT district, date_trunc('hour', event_time) AS hour, count(*) AS passes
        FROM verdicts GROUP BY ALL"""
    pass_counts = {
        (row["district"], row["hour"]): row["passes"]
        for row in run_reference_sql(counts_sql, sample_data)
    }
    rows = collect_rows(learning.traffic_forecast(spark, sample_data))
    sections_df = read_table(spark, sample_data, "road_sections")
    assert len(rows) == 168 * sections_df.select("district").dropna().distinct().count()
    forecast = np.array([row["forecast"] for row in rows])
    actual, last_week = (
        np.array(
            [
                pass_counts.get((row["district"], row["hour_start"] - lag * WEEK), 0)
                for row in rows
            ]
        )
        for lag in (0, 1)
    )
    assert np.all(forecast >= 0) and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.35
    )
    assert np.linalg.norm(forecast - actual) <= 0.95 * np.linalg.norm(
        last_week - actual
    )
    cutoff = utc_midnight(date(2025, 2, 24))
    train_df = load_history(spark, sample_data).where(F.col("event_time") < cutoff)
    assert_same_rows(
        collect_rows(traffic.forecast_passes(train_df, sections_df, cutoff)), rows
    )


def test_driving_styles_form_four_compact_clusters(spark, sample_data):
    complete_passes_sql = f"""WITH {PASSES}
        SELECT radar_id, vehicle_id, pass_start, speeds FROM passes
        WHERE readings = 10 AND list_min(speeds) >= 0 AND list_max(speeds) <= 150"""
    result_df = learning.driving_style_clusters(spark, sample_data)
    passes = join_ground_truth(result_df, complete_passes_sql, sample_data, PASS_KEY)
    speeds = np.stack(passes.speeds)
    cluster_ids = passes.cluster_id.to_numpy()
    profiles = speeds - speeds.mean(axis=1, keepdims=True)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        (profiles - centroids[cluster_ids]) ** 2
    ).sum() <= 0.4 * total_sum_of_squares


@pytest.mark.parametrize("passes", [0, 1, 3])
def test_assigns_one_cluster_per_pass_when_fewer_passes_than_clusters(spark, passes):
    records = [("R1", str(i), at(0), [i, -i]) for i in range(passes)]
    schema = "radar_id string, vehicle_id string, pass_start timestamp, profile array<double>"
    clustered_df = driving_styles.cluster_profiles(
        create_literal_df(spark, records, schema)
    )
    assert collect_sorted_values(clustered_df, "cluster_id") == list(range(passes))


def test_detects_injected_anomalies_without_false_positives(spark):
    rng = np.random.default_rng(6)
    incidents = {
        ("R1", 100): ("closure", 0, 38),
        ("R2", 200): ("surge", 90, 38),
        ("R1", 300): ("accident", 25, 12),
        ("R3", 400): ("faulty_camera", 25, 70),
    }
    records = []
    # Neither a newly installed radar nor a verdict with an outlier date should be flagged.
    for radar_id, first_hour in {"R1": 0, "R2": 0, "R3": 0, "new": 2 * 168}.items():
        for hour in range(first_hour, 3 * 168):
            _, volume, speed = incidents.get(
                (radar_id, hour), (None, rng.integers(20, 30), 38)
            )
            for avg_speed in rng.normal(speed, 6, volume):
                event_fields = {"radar_id": radar_id, "event_time": at(3600 * hour)}
                records.append(
                    {"verdict_id": len(records), "avg_speed": avg_speed, **event_fields}
                )
    records.append(
        {"verdict_id": -1, "radar_id": "R1", "event_time": at(-3600 * 24 * 365)}
    )
    history_df = create_literal_df(spark, records, SCHEMAS["verdict_history"])
    anomalies_df = traffic.find_anomalies(
        history_df, create_literal_df(spark, [], SCHEMAS["road_sections"])
    )
    assert collect_sorted_values(
        anomalies_df, "radar_id", "hour_start", "finding"
    ) == sorted(
        (radar_id, at(3600 * hour), finding)
        for (radar_id, hour), (finding, _, _) in incidents.items()
    )
