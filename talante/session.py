"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Let Spark delete checkpoints from the shared directory once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Capturing a Python call site for every column expression adds many JVM calls,
    # and streaming jobs rebuild their expressions for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
}


def create_builder() -> SparkSession.Builder:
    """Create a session builder. Master, memory and shared directory come from the Spark config."""
    return SparkSession.builder.appName("talante").config(map=_SPARK_CONF)
