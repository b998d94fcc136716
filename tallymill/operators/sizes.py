"""DataFrame size estimates from optimizer statistics, available without running a job.

These are the statistics that ``explain("cost")`` prints. PySpark has no accessor for them, so this
module reads them from the JVM. They are only used to choose between equivalent plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
