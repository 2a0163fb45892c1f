"""Test user-defined functions, lifecycle hooks and model inference."""

import io
import json
from urllib.error import HTTPError

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbline.basics.scaling import apply_scale_factors
from kerbline.operators.inference import run_inference
from kerbline.operators.user_code import (
    BundleProcessor,
    apply_row_function,
    apply_with_lifecycle,
)
from kerbline.session import scoped_settings
from kerbline.vision.glyphs import GlyphRecogniser
from kerbline.vision.hosted import HostedRecogniser
from tests.support.building import GLYPHS, render_image
from tests.support.comparing import collect_sorted_values


@pytest.fixture
def note(tmp_path):
    """Return a function that logs events to a file shared by the test and the Spark workers."""

    def log_event(event) -> None:
        with open(tmp_path / "notes", "a") as log_file:
            print(event, file=log_file)

    log_event.read = lambda: (tmp_path / "notes").read_text().split()
    return log_event


def test_row_function_can_emit_zero_or_more_rows(spark):
    def repeat(row, text):
        return [{"id": row["id"], "text": text}] * row["id"]

    repeated = apply_row_function(
        spark.range(3), repeat, "id bigint, text string", text="x"
    )
    assert collect_sorted_values(repeated, "id") == [1, 2, 2]


def test_scale_factors_and_second_stage_are_configurable(spark):
    def scale_and_duplicate_nonzero(batch, factor):
        scaled_rows = [
            (row["event_id"], row["value"] * factor)
            for row in batch.to_pylist()
            if row["value"]
        ]
        for event_id, scaled in scaled_rows * 2:
            yield pa.record_batch([[event_id], [scaled]], ["event_id", "scaled"])

    events = spark.range(3).select(
        F.col("id").alias("event_id"), (F.col("id") * 1.0).alias("value")
    )
    assert collect_sorted_values(apply_scale_factors(events), "scaled") == [0, 8, 16]
    scaled = apply_scale_factors(events, 3, 10, scale_and_duplicate_nonzero)
    assert collect_sorted_values(scaled, "scaled") == [30, 30, 60, 60]


@pytest.mark.parametrize("fails", [False, True])
def test_hooks_wrap_each_bundle_and_teardown_always_runs(spark, note, fails):
    class RecordingProcessor(BundleProcessor):
        def setup(self):
            note("setup")

        def start_bundle(self):
            note("start")

        def process(self, bundle):
            if fails:
                raise RuntimeError("made-up failure")
            note(bundle.num_rows)
            yield bundle

        def finish_bundle(self):
            note("finish")

        def teardown(self):
            note("teardown")

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = apply_with_lifecycle(
            spark.range(0, 5, 1, 1), RecordingProcessor(), "id bigint"
        )
        if fails:
            with pytest.raises(PythonException, match="made-up failure"):
                result.collect()
            assert note.read() == ["setup", "start", "teardown"]
        else:
            assert len(result.collect()) == 5
            assert note.read() == "setup start 3 finish start 2 finish teardown".split()


def test_inference_loads_model_once_limits_batch_size_and_skips_nulls(spark, note):
    class DoublingModel:
        def __init__(self):
            note("load")

        def __call__(self, inputs):
            note(len(inputs))
            return [2 * value for value in inputs]

        def close(self):
            note("close")

    inputs = spark.range(0, 6, 1, 1).select(F.nullif("id", F.lit(2)).alias("x"))
    scored = run_inference(inputs, DoublingModel, "x", "y", LongType(), batch_size=2)
    assert collect_sorted_values(scored, "x", "y") == [
        (None, None),
        (0, 0),
        (1, 2),
        (3, 6),
        (4, 8),
        (5, 10),
    ]
    assert note.read() == ["load", "2", "2", "1", "close"]


def test_inference_raises_on_result_count_mismatch(spark):
    scored = run_inference(
        spark.range(0, 3, 1, 1), lambda: lambda xs: xs[1:], "id", "y", LongType()
    )
    with pytest.raises(PythonException, match="2 results for 3 inputs"):
        scored.collect()


def test_glyph_recogniser_reads_each_text_line_regardless_of_batching():
    recogniser = GlyphRecogniser(GLYPHS | {"0": GLYPHS["O"]})
    images = [render_image(" A  B ", "", "GO"), b"P4\n8 8\n", render_image(" ")]
    assert recogniser(images) == [["A  B", "G0"], None, []]
    assert [recogniser([image])[0] for image in images] == recogniser(images)


@pytest.mark.parametrize(
    ("statuses", "requests"), [([503, 429, 200], 3), ([400, 200], 1), ([503] * 4, 3)]
)
def test_hosted_recogniser_retries_only_transient_errors(statuses, requests):
    request_bodies = []

    # Stub the HTTP call; the URL below is a placeholder.
    def fake_send(request, timeout):
        request_bodies.append(json.loads(request.data))
        if (status := statuses[len(request_bodies) - 1]) != 200:
            raise HTTPError(request.full_url, status, "", None, None)
        return io.BytesIO(b'{"texts": [["ABC-1234"]]}')

    model = HostedRecogniser(
        "https://ocr.invalid/", attempts=3, first_pause_seconds=0, send=fake_send
    )
    if statuses[requests - 1] == 200:
        assert model([b"abc"]) == [["ABC-1234"]]
    else:
        with pytest.raises(HTTPError):
            model([b"abc"])
    assert request_bodies == [{"images": ["YWJj"]}] * requests
