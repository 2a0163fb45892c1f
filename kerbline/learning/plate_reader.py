"""Train and apply a plate recognition model using manually reviewed photos.

The model consists of one pixel template per character, fitted by majority vote over the annotated
cells, and a list of common plate layouts (patterns of letters and digits).
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from kerbline.operators.inference import ModelLoader, run_inference
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.plates.reviews import get_latest_reviews
from kerbline.sources.literals import create_literal_df
from kerbline.vision.images import CELL_SIDE, decode_image_cells
from kerbline.vision.plate_search import DIGIT, HYPHEN, LETTER, SEPARATOR, PlateSearch

MODEL_SCHEMA = "templates map<string, bigint>, layouts array<string>"

_PIXELS_PER_CELL = CELL_SIDE * CELL_SIDE

# Captures a plate's leading run of letters or digits, which may be followed by a separator.
_FIRST_RUN_PATTERN = "^([A-Z]+|[0-9]+)[A-Z0-9]*$"

_REALIGNMENT_ITERATIONS = 2


def train_plate_reader(
    photos: DataFrame,
    reviews: DataFrame,
    model_path: str,
    min_layout_share: float = 0.01,
) -> None:
    """Train on the reviewed photos and save the model to ``model_path``, which must not exist.

    Reviewers do not always type the separator shown on the plate. Training starts from the typed
    text, then uses the templates to infer whether each photo has a separator after the first run.

    Templates are fitted on labels of any length and layout. The reader only searches for layouts
    that account for at least ``min_layout_share`` of the labels, and treats rarer ones as typos.
    With 0 it searches for every observed layout, at the cost of more false reads.
    """
    labelled_df = materialise(_extract_labelled_plates(photos, reviews))
    has_separator = F.trim("plate").rlike("[- ]")
    templates = _fit_templates(labelled_df.withColumn("has_separator", has_separator))
    for _ in range(_REALIGNMENT_ITERATIONS if templates else 0):
        has_separator = _template_distance(templates, F.lit(True)) < _template_distance(
            templates, F.lit(False)
        )
        templates = _fit_templates(
            labelled_df.withColumn("has_separator", has_separator)
        )
    layouts = _find_common_layouts(
        labelled_df.withColumn("has_separator", has_separator), min_layout_share
    )
    model = create_literal_df(photos.sparkSession, [(templates, layouts)], MODEL_SCHEMA)
    model.write.parquet(model_path)


def load_plate_reader(spark: SparkSession, model_path: str) -> ModelLoader:
    model = spark.read.schema(MODEL_SCHEMA).parquet(model_path).first()
    return partial(PlateSearch, model.templates, model.layouts)


def predict_plates(photos: DataFrame, model_loader: ModelLoader) -> DataFrame:
    """Predict each readable photo's ``plate`` from its pixels alone; null if none is found."""
    predictions = run_inference(
        photos, model_loader, "image_bytes", "plate", StringType()
    )
    readable_df = predictions.filter(F.col("plate").isNotNull())
    return readable_df.select("photo_id", F.nullif("plate", F.lit("")).alias("plate"))


def _extract_labelled_plates(photos: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each valid review's label, first run length and cells from the annotated position."""

    @F.arrow_udf(ArrayType(LongType()))
    def crop_cells(
        images: pa.Array, bands: pa.Array, starts: pa.Array, widths: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (images, bands, starts, widths)))
        return pa.array([_slice_cells(*row) for row in rows], pa.list_(pa.int64()))

    labels = (
        get_latest_reviews(reviews)
        .select(
            "image_url", "plate", "plate_at.*", F.col("reviewed_plate").alias("label")
        )
        .withColumn(
            "first_run", F.length(F.regexp_extract("label", _FIRST_RUN_PATTERN, 1))
        )
        .filter((F.col("band") >= 0) & (F.col("cell") >= 0) & (F.col("first_run") > 0))
    )
    cells = crop_cells("image_bytes", "band", "cell", F.length("label") + 1).alias(
        "cells"
    )
    return join_null_safe(photos, labels, ["image_url"]).select(
        "plate", "label", "first_run", cells
    )


def _slice_cells(
    image: bytes | None, band: int, start: int, width: int
) -> np.ndarray | None:
    grid = decode_image_cells(image)
    if grid is None or band >= len(grid):
        return None
    return grid[band, start : start + width].view(np.int64)


def _build_character_examples(has_separator: Column) -> Column:
    """Pair each character of the label with the pixels of its corresponding cell."""

    def build_example(character: Column, index: Column) -> Column:
        separator_offset = (has_separator & (index >= F.col("first_run"))).cast("int")
        pixels = F.get("cells", index + separator_offset)
        return F.struct(character.alias("character"), pixels.alias("pixels"))

    return F.transform(F.split("label", ""), build_example)


def _fit_templates(labelled_df: DataFrame) -> dict[str, int]:
    """Fit a template for each letter, digit and the hyphen by per-pixel majority vote."""
    hyphen_example = F.struct(
        F.lit(HYPHEN).alias("character"),
        F.when(
            F.col("has_separator") & F.col("plate").contains(HYPHEN),
            F.get("cells", "first_run"),
        ).alias("pixels"),
    )
    majority_bits = (
        F.shiftleft((F.avg(F.getbit("pixels", F.lit(bit))) > 0.5).cast("bigint"), bit)
        for bit in range(_PIXELS_PER_CELL)
    )
    templates = (
        labelled_df.select(
            F.inline(
                F.array_append(
                    _build_character_examples(F.col("has_separator")), hyphen_example
                )
            )
        )
        .filter(F.col("pixels").isNotNull())
        .groupBy("character")
        .agg(reduce(lambda left, right: left.bitwiseOR(right), majority_bits))
    )
    return dict(templates.collect())


def _template_distance(templates: Mapping[str, int], has_separator: Column) -> Column:
    """Return the Hamming distance to the label's templates.

    A cell outside the image counts as differing in half of its pixels.
    """
    template_map = F.map_from_arrays(
        F.lit(list(templates)), F.lit(list(templates.values())).cast("array<bigint>")
    )

    def add_distance(acc: Column, example: Column) -> Column:
        distance = F.bit_count(
            example["pixels"].bitwiseXOR(template_map[example["character"]])
        )
        return acc + F.coalesce(distance, F.lit(_PIXELS_PER_CELL // 2))

    return F.aggregate(_build_character_examples(has_separator), F.lit(0), add_distance)


def _find_common_layouts(labelled_df: DataFrame, min_share: float) -> Sequence[str]:
    """Return the common layouts, such as ``AAA-9999``, in descending order of frequency."""
    char_classes = F.regexp_replace(
        F.regexp_replace("label", "[A-Z]", LETTER), "[0-9]", DIGIT
    )
    separator = F.when(F.col("has_separator"), SEPARATOR).otherwise("")
    layout = F.overlay(char_classes, separator, F.col("first_run") + 1, F.lit(0))
    readable_df = labelled_df.filter(F.col("cells").isNotNull())
    layout_counts = readable_df.groupBy(layout.alias("layout")).count()
    common_layouts = layout_counts.filter(
        F.col("count") >= min_share * readable_df.count()
    )
    return [
        row.layout
        for row in common_layouts.orderBy(F.desc("count"), "layout").collect()
    ]
