"""Text and plate recognition queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.dataset import read_table_balanced, read_table
from kerbline.vision.glyphs import build_glyph_model_loader
from kerbline.vision.recognition import detect_texts, extract_plates_from_detections


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the texts in each stored photo, returning null for missing or unreadable images."""
    model_loader = build_glyph_model_loader(read_table(spark, data_dir, "glyph_model"))
    photos = read_table_balanced(spark, data_dir, "vehicle_photos")
    return detect_texts(photos, model_loader).select("photo_id", "texts")


def extract_license_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the licence plate from each stored text detection."""
    return extract_plates_from_detections(
        read_table(spark, data_dir, "text_detections")
    )
