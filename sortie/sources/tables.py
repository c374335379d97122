"""Reads of the stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. The readers
only select columns; Catalyst prunes the scan to the columns a job uses and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import TELEMETRY_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's dataset, usable as a streaming file source.

    A file stream needs a folder or a glob; the braces make a single-file
    table readable as a stream as well.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def telemetry_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample feed: one row per sample, repeats and dirty values as stored."""
    df = read_table(spark, data_dir, "telemetry_samples")
    return df.select(
        F.col("session_id").cast("string"),
        F.col("t_s").cast("bigint"),
        *[F.col(c).cast("double") for c in TELEMETRY_COLUMNS[2:7]],
        F.col("event").cast("string"),
        F.col("fail_reason").cast("string"),
    )


def flight_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_manifests")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def drilldown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drilldown_requests")


def fleet_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_views")
