"""Run text recognition on photos and extract licence plates from the detections."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from kerbline.functions.plates import PLATE_PATTERN, extract_plate
from kerbline.operators.inference import DEFAULT_BATCH_SIZE, ModelLoader, run_inference


def detect_texts(
    photos: DataFrame, load_model: ModelLoader, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Add a ``texts`` column with the text that the model detects in ``image_bytes``."""
    output_type = ArrayType(StringType())
    return run_inference(
        photos, load_model, "image_bytes", "texts", output_type, batch_size
    )


def recognise_plates(
    photos: DataFrame,
    load_model: ModelLoader,
    pattern: str = PLATE_PATTERN,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add a ``license_plate`` column with the plate recognised in ``image_bytes``."""
    detections = detect_texts(photos, load_model, batch_size)
    return detections.withColumn("license_plate", extract_plate("texts", pattern)).drop(
        "texts"
    )


def extract_plates_from_detections(
    detections: DataFrame, pattern: str = PLATE_PATTERN
) -> DataFrame:
    """Extract each detection's plate, then deduplicate, so the ``texts`` arrays are never shuffled."""
    plate = extract_plate("texts", pattern).alias("license_plate")
    return detections.select("detection_id", "image_url", plate).distinct()
