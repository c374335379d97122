"""Tables published together as one version.

A job writes every table of a run into a fresh version folder and only then
points ``<root>/_current`` at it, so readers never see one table of a run
next to another run's tables, and a failed or rejected run leaves the
previous version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def current_version(spark: SparkSession, root: str) -> str | None:
    """The published version folder under ``root``, or None before the first publish."""
    try:
        rows = spark.read.text(f"{root}/_current").collect()
    except AnalysisException:
        return None
    return rows[0][0] if rows else None


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/{version}/{name}")


def new_version(root: str) -> str:
    """The folder of a version to be; readers don't see it before :func:`make_current`."""
    return f"{root}/v-{uuid.uuid4().hex}"


def add_table(spark: SparkSession, version: str, name: str, df: DataFrame) -> DataFrame:
    """Write a table into a new version and return it as stored."""
    df.write.mode("errorifexists").parquet(f"{version}/{name}")
    return spark.read.schema(df.schema).parquet(f"{version}/{name}")


def make_current(spark: SparkSession, version: str) -> None:
    root, name = version.rsplit("/", 1)
    spark.createDataFrame([(name,)], "value STRING").coalesce(1).write.mode("overwrite").text(f"{root}/_current")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write every table into a new version folder, then make it current."""
    version = new_version(root)
    for name, df in tables.items():
        add_table(spark, version, name, df)
    make_current(spark, version)
    return version.rsplit("/", 1)[1]
