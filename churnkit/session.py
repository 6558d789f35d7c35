"""A ``SparkSession`` configured for the churn jobs.

Adaptive query execution re-plans at run time: it coalesces small shuffle
partitions, turns joins whose measured side is below the broadcast threshold
into broadcast joins, and splits skewed join partitions. Timestamps are wall
clock without a zone, so the session zone is pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "churnkit", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the churn defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
