"""Default parameters and shared-storage helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Paths of the intermediate tables written since ``materialize_result`` began, if it did.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)

# Decision threshold for flagging a customer as likely to churn.
THRESHOLD = 0.45
# Risk tier cut-offs on the churn probability: medium, high, critical.
TIER_MEDIUM = 0.25
TIER_HIGH = 0.45
TIER_CRITICAL = 0.70
# Campaign economics: dollars of monthly revenue per customer, months of
# revenue a saved customer brings, dollars per contacted customer, and the
# share of contacted churners the campaign keeps.
MONTHLY_REVENUE = 65.0
REVENUE_MONTHS = 12
CONTACT_COST = 10.0
SAVE_RATE = 0.30
# Profit-curve grid: thresholds k/100 for k in this inclusive range.
PROFIT_GRID = (10, 89)
# Holdout fraction, cross-validation folds and seed for training.
TEST_FRACTION = 0.2
FOLDS = 5
SEED = 42
# Survival horizons (on the tenure axis, in months) and the Cox ridge strength.
HORIZONS = (30, 60, 90)
COX_PENALIZER = 0.1
# Risk segmentation: clusters and k-means restarts.
SEGMENTS = 4
KMEANS_STARTS = 10


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the driver and all executors, the same in every session.

    The cluster names it in ``spark.checkpoint.dir``; without that setting the
    session's warehouse folder is used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table: every session replaces the same one."""
    return f"{shared_root(spark)}/churnlens/{name}"


def join_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def scratch_path(spark: SparkSession) -> str:
    """A new location for an intermediate table."""
    base = spark.sparkContext.getCheckpointDir() or f"{shared_root(spark)}/churnlens/intermediate"
    return f"{base}/{uuid.uuid4().hex}"


@contextmanager
def compilable(spark: SparkSession) -> Iterator[None]:
    """Run stages whose generated code is too long for the JVM to compile one operator at a time.

    The JVM interprets methods of over 8,000 bytes, however often they run, and
    the features of a row alone take more than that in one method.
    """
    name, limit = "spark.sql.codegen.hugeMethodLimit", "8000"
    before = spark.conf.get(name)
    if int(before) <= int(limit):
        yield
        return
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several later steps read, and read it back.

    The rows go to a new folder under the shared root, so a lost executor
    costs a re-read and not a recomputation, and later steps read only the
    columns they use.
    """
    path = scratch_path(df.sparkSession)
    if (written := _written.get()) is not None:
        written.append(path)
    with compilable(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_result(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the frame that ``make`` returns, then delete what was materialized on the way to it."""
    outer = _written.set([])
    own = _written.get()
    try:
        df = make()
        _written.reset(outer)
        return materialize(df)
    finally:
        if _written.get() is own:
            _written.reset(outer)
        for path in own:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
