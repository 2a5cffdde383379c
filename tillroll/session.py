"""Session settings that the jobs are designed for.

``configure`` sets only what is unset (or what the caller passes), so a
cluster's own settings win: adaptive execution with partition coalescing and
skew-join splitting, a UTC session time zone, and vectorised Parquet reads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.enableVectorizedReader": "true",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Apply the recommended settings where unset, plus ``overrides``; return what changed."""
    changed: dict[str, str] = {}
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            changed[key] = value
    for key, value in (overrides or {}).items():
        spark.conf.set(key, value)
        changed[key] = value
    return changed
