"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import join_path
from churnlens.functions.text import strip_ws
from churnlens.schema import SUBSCRIBERS, TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    A missing path raises Spark's PATH_NOT_FOUND error: a job never runs on
    an absent input.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "subscribers")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered subscriber CSV export.

    Every field is read as text, headers are stripped of white space, and the
    columns are cast to the declared export types by name.  A missing file is
    an error.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    cols = []
    for field in SUBSCRIBERS.fields:
        if field.name in raw.columns:
            c = F.col(f"`{field.name}`")
            if field.dataType.typeName() != "string":
                c = strip_ws(c).try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_records_json(spark: SparkSession, path: str) -> DataFrame:
    """Read customer records stored as JSON lines into a one-column table.

    Each line becomes the ``body`` text of one request, so that files of
    records run through the same validation as the request stream.
    """
    return spark.read.text(path).withColumnRenamed("value", "body")
