"""SparkSession setup for standalone jobs. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance-only defaults, each applied only if it is not already set.
_TUNING_CONFIG = {
    # The tables compress to a few bytes per row, so even 1 MB is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Tasks hold one sketch per day or node, and fall back to sort-based aggregation above this.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving unspecified settings to ``spark-submit`` and the cluster."""
    builder = (
        SparkSession.builder.appName("tallybook")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording the Python call site of each column operation makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(config or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
