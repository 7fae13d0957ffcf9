"""SparkSession setup for job processes. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "placetally",
    "spark.ui.enabled": "false",
    # A long-running job would otherwise retain the checkpointed results of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Isolation is unnecessary with one job per process, and disabling it lets streams reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def job_session(settings: Mapping[str, str]) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults."""
    return SparkSession.builder.config(map={**_DEFAULTS, **settings}).getOrCreate()
