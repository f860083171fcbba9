"""SparkSession builder with the project's default settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "deedwright") -> SparkSession.Builder:
    """Return a session builder, leaving the master and resources to the caller or the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
