"""A Spark session configured for the warehouse jobs.

The settings are the ones the jobs' plans are designed around: adaptive execution
(re-planned joins, coalesced small partitions, split skewed partitions), UTC session
time so timestamps and dates mean the same on every executor, and the Spark UI off for
batch runs. Cluster settings such as ``spark.checkpoint.dir`` are read, not replaced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` (pass a dict
    with ``**``, as setting names contain dots) overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
