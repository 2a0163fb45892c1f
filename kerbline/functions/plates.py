"""Licence plate extraction and normalisation for OCR text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three letters, an optional separator and four digits. Word boundaries use explicit lookarounds
# because the behaviour of \b next to non-ASCII letters differs between Java versions.
PLATE_PATTERN = r"(?<![A-Za-z0-9_])[A-Z]{3}[- ]?[0-9]{4}(?![A-Za-z0-9_])"

# Placeholder for a ticket's plate when no text was detected in its photo.
NO_TEXTS = "no texts found"


def extract_plate(texts: Column | str, pattern: str = PLATE_PATTERN) -> Column:
    """Extract the leftmost plate from the first text that contains one.

    Returns ``NO_TEXTS`` for an empty array, and null if the array is null or no text matches.
    """
    first_with_plate = F.get(F.filter(texts, lambda text: text.rlike(pattern)), 0)
    return F.when(F.size(texts) == 0, NO_TEXTS).otherwise(
        F.regexp_extract(first_with_plate, pattern, 0)
    )


def normalise_plate(plate: Column | str) -> Column:
    """Remove spaces and hyphens and uppercase ASCII letters; return null if there is no plate."""
    normalised = F.translate(
        F.nullif(plate, F.lit(NO_TEXTS)),
        string.ascii_lowercase + " -",
        string.ascii_uppercase,
    )
    return F.nullif(normalised, F.lit(""))
