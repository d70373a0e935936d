"""Request counts per key.

All counts are plain ``groupBy(...).count()``: Spark adds the count per key
inside each task before the shuffle (partial aggregation), so a host holding a
third of all requests costs one row per task, not a third of the data in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.requests import ERROR_STATUS, dimension_keys

# The dims of the one count table that feeds every report.
STATUS = "status"
HOST = "host"
RESOURCE = "resource"
ERROR_RESOURCE = "error_resource"


def dimension_counts(reqs: DataFrame) -> DataFrame:
    """``(dim, key, cnt)`` for every status, host, resource and failing resource."""
    return dimension_keys(reqs.select("status", "host", "resource")).groupBy("dim", "key").agg(F.count("*").alias("cnt"))


def key_counts(reqs: DataFrame, key: str) -> DataFrame:
    """``(key, cnt)``: requests per exact value of one column."""
    return reqs.groupBy(key).agg(F.count("*").alias("cnt"))


def status_counts(reqs: DataFrame) -> DataFrame:
    return key_counts(reqs, "status")


def status_range_counts(reqs: DataFrame, low: int, high: int) -> DataFrame:
    """Status counts for codes ``low..high``; the filter runs before the shuffle."""
    return status_counts(reqs.where(F.col("status").between(low, high)))


def status_class_counts(reqs: DataFrame) -> DataFrame:
    """Requests per status class, the hundreds digit of the status (099 is class 0)."""
    return reqs.groupBy(F.expr("cast(status div 100 as int)").alias("status_class")).agg(F.count("*").alias("cnt"))


def error_resource_counts(reqs: DataFrame) -> DataFrame:
    """Failed requests (status 400 or above) per resource; resources without one give no row."""
    return key_counts(reqs.where(F.col("status") >= ERROR_STATUS), "resource")
