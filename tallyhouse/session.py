"""SparkSession builder with defaults tuned for these jobs. Any other Spark 4.1 session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark mostly reports average block sizes, which would hide hot keys from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Documents and series compress so well that a small shuffle partition can still be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A merge generates more classes than the default codegen cache holds, so streams would recompile them per batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams checkpoint data in every micro-batch; let Spark delete those files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
