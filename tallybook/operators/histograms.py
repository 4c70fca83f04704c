"""Build histograms of durations with labelled bins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bin_edges(width: int, upper: int) -> list[int]:
    """Return the inclusive upper edge of each bin. The last bin may be narrower than ``width``."""
    if width < 1 or upper < 1:
        raise ValueError(f"width and upper must be positive, not {width} and {upper}")
    return [*range(width, upper, width), upper]


def duration_histogram(
    df: DataFrame, days_col: str, width: int, upper: int, weight: str | None = None
) -> DataFrame:
    """Count rows, or sum their ``weight``, in bins such as ``0-30``, ``31-60`` and so on.

    Returns ``bin`` and ``frequency`` for non-empty bins. Negative durations fall in the first bin.
    Durations that are null or above ``upper`` are grouped in a null bin.
    """
    edges = bin_edges(width, upper)
    starts = [0] + [edge + 1 for edge in edges[:-1]]
    labels = F.lit(
        [f"{start}-{edge}" for start, edge in zip(starts, edges, strict=True)]
    )
    bin_index = F.greatest(F.ceil(F.col(days_col) / width) - 1, F.lit(0)).cast("int")
    bin_label = F.when(F.col(days_col) <= upper, F.get(labels, bin_index))
    frequency = F.sum(weight) if weight else F.count("*")
    return df.groupBy(bin_label.alias("bin")).agg(frequency.alias("frequency"))
