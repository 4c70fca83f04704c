"""Decode customer segment codes such as ``C1`` or ``F3`` (case- and whitespace-sensitive)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for a code's first and last character, and the fallback for unmapped values.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
UNKNOWN = "unknown"


def demographic(segment: Column) -> Column:
    """Map the segment code's first character to its household demographic."""
    return _code_to_label(F.substring(segment, 1, 1), DEMOGRAPHICS)


def age_band(segment: Column) -> Column:
    """Map the segment code's last character to its age band."""
    return _code_to_label(F.substring(segment, -1, 1), AGE_BANDS)


def _code_to_label(code_col: Column, labels: Mapping[str, str]) -> Column:
    matches = [F.when(code_col == code, label) for code, label in labels.items()]
    return F.coalesce(*matches, F.lit(UNKNOWN))
