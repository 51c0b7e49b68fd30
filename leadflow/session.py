"""Session settings the jobs are designed for.

Adaptive execution re-plans joins at run time: a side that turns out small is
broadcast (a size checked on real statistics, with sort-merge as the fallback)
and a skewed key's partitions are split. Shuffle partitions are coalesced
towards the advisory size, so ``spark.sql.shuffle.partitions`` only needs to
be an upper bound: about the largest shuffle's bytes divided by the advisory
size (for example 100 TB of shuffle at 256 MB is about 400,000). Scans split
files into 256 MB tasks. Time arithmetic uses UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON objects may repeat a key
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "leadflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
