"""Jobs over the raw subscriber export: cleaning steps and the cleaned stage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import config
from churnlens.operators import cleaning as ops
from churnlens.plans.common import cleaned
from churnlens.schema import YES_NO_COLUMNS
from churnlens.sources.stages import write_stage
from churnlens.sources.tables import read_subscribers

log = logging.getLogger(__name__)


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    """Every text value of the export without edge white space; numbers as they are."""
    return ops.trim_strings(read_subscribers(spark, root))


def coerce_total_charges(spark: SparkSession, root: str) -> DataFrame:
    """TotalCharges parsed to a double; blanks and junk give 0."""
    raw = read_subscribers(spark, root)
    return raw.select("customerID", ops.coerce_total_charges(F.col("TotalCharges")).alias("TotalCharges"))


def encode_label(spark: SparkSession, root: str) -> DataFrame:
    """Churn label as 1, 0 or null after trimming."""
    raw = read_subscribers(spark, root)
    return raw.select("customerID", ops.encode_label(F.col("Churn")).alias("Churn"))


def encode_yes_no(spark: SparkSession, root: str) -> DataFrame:
    """The five yes/no columns as 1, 0 or null after trimming."""
    raw = read_subscribers(spark, root)
    return raw.select("customerID", *[ops.encode_yes_no(F.col(c)).alias(c) for c in YES_NO_COLUMNS])


def dedupe_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows equal apart from the ID merged into one, keeping the smallest ID."""
    return ops.dedupe_profiles(read_subscribers(spark, root))


def clean_customers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Clean the export, write it as the cleaned stage table and return it.

    The table replaces any earlier one at ``output`` (default: the
    ``clean_customers`` table under the session's shared folder).  The
    returned frame reads the written table, so later steps start from the
    materialised rows rather than recomputing the cleaning.  The run's
    ``quality_summary`` figures are logged and written beside the table.
    """
    path = output or config.output_path(spark, "stages/clean_customers")
    table = write_stage(cleaned(spark, root), path)
    report = write_stage(ops.quality_summary(read_subscribers(spark, root), table), f"{path}_quality")
    log.info("cleaned subscribers: %s", report.first().asDict())
    return table


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Figures of one cleaning run: rows before/after, duplicates, nulls, churn rate."""
    return ops.quality_summary(read_subscribers(spark, root), cleaned(spark, root))
