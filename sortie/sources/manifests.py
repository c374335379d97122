"""Flight manifests: the generation stamp and session list of each upload batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of one manifest document (``manifest.json``).
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("generated_at", T.StringType()),
        T.StructField(
            "sessions",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("session_id", T.StringType()),
                        T.StructField("duration_s", T.LongType()),
                        T.StructField("file", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per listed session entry, with its 0-based position in the list.

    A NULL entry gives a row of NULL fields; an empty list gives no rows.
    """
    return manifests.select(
        "batch_id", "generated_at", F.posexplode("sessions").alias("position", "entry")
    ).select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        F.col("entry.session_id").alias("session_id"),
        F.col("entry.duration_s").cast("bigint").alias("duration_s"),
        F.col("entry.file").alias("file"),
        "generated_at",
    )


def latest_listing(manifests: DataFrame) -> DataFrame:
    """Per listed session id, the entry of the largest batch listing it.

    Returns ``session_id, listed_count, batch_id, generated_at, duration_s``;
    one row per distinct non-NULL id. The aggregate is a struct maximum, so it
    is combined map-side before the shuffle.
    """
    entries = manifest_entries(manifests).where(F.col("session_id").isNotNull())
    latest = F.max(F.struct("batch_id", "position", "generated_at", "duration_s"))
    return (
        entries.groupBy("session_id")
        .agg(F.count("*").alias("listed_count"), latest.alias("_latest"))
        .select(
            "session_id",
            "listed_count",
            F.col("_latest.batch_id").alias("batch_id"),
            F.col("_latest.generated_at").alias("generated_at"),
            F.col("_latest.duration_s").alias("duration_s"),
        )
    )


def session_stamps(manifests: DataFrame | None, spark=None) -> DataFrame | None:
    """``session_id, generated_at`` from the latest manifest listing each session."""
    if manifests is None:
        return None
    return latest_listing(manifests).select("session_id", "generated_at")
