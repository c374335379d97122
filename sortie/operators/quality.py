"""Data-quality checks on the sample feed and the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.sources import manifests


def key_violations(telemetry: DataFrame, keys: tuple[str, ...] = ("session_id", "t_s")) -> DataFrame:
    """Every key that occurs more than once, with its copies and distinct full rows.

    Keys are counted first, on the key columns alone. Only the rows of
    repeated keys are then grouped on all their columns (grouping treats NULL
    as equal to NULL and NaN as equal to NaN) and counted per key. All
    aggregates combine map-side, so a repeated key never gathers its rows in
    one task.
    """
    repeated = telemetry.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    rows = telemetry.join(repeated, list(keys), "left_semi")
    distinct_rows = rows.groupBy(*telemetry.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    )


def feed_counts(telemetry: DataFrame) -> DataFrame:
    """One row: violating keys, sample rows and distinct sessions of the feed."""
    per_key = telemetry.groupBy("session_id", "t_s").agg(F.count(F.lit(1)).alias("_c"))
    per_session = per_key.groupBy("session_id").agg(
        F.sum("_c").alias("_rows"), F.count_if(F.col("_c") > 1).alias("_bad")
    )
    return per_session.agg(
        F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint").alias("violating_keys"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("telemetry_rows"),
        F.count(F.lit(1)).alias("sessions"),
    )


def manifest_reconciliation(telemetry: DataFrame, manifest_table: DataFrame) -> DataFrame:
    """Sessions listed without samples, samples without a listing, and duration mismatches.

    One row per session id found in the feed or as a non-NULL manifest entry.
    The planned duration is the one of the largest batch listing the id.
    """
    observed = telemetry.groupBy("session_id").agg((F.max("t_s") + 1).alias("telemetry_duration_s"))
    listed = manifests.latest_listing(manifest_table).select(
        "session_id", "listed_count", F.col("duration_s").alias("manifest_duration_s")
    )
    both = observed.join(listed, "session_id", "full_outer")
    has_samples = F.col("telemetry_duration_s").isNotNull()
    is_listed = F.col("listed_count").isNotNull()
    status = (
        F.when(is_listed & ~has_samples, F.lit("missing_telemetry"))
        .when(has_samples & ~is_listed, F.lit("unlisted"))
        .when(
            F.col("manifest_duration_s").isNotNull()
            & has_samples
            & (F.col("manifest_duration_s") != F.col("telemetry_duration_s")),
            F.lit("duration_mismatch"),
        )
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "session_id",
        F.coalesce(F.col("listed_count"), F.lit(0)).cast("bigint").alias("listed_count"),
        F.col("manifest_duration_s").cast("bigint"),
        F.col("telemetry_duration_s").cast("bigint"),
        status.alias("status"),
    )



def sample_coverage(telemetry: DataFrame) -> DataFrame:
    """Per session: how much of its time span carries samples, and how many rows repeat.

    Features are shares of rows, so a session with missing seconds or repeated
    rows weighs time unevenly; this report shows by how much. Columns:
    ``t_min``, ``t_max``, ``span_s`` (``t_max - t_min + 1``),
    ``sampled_seconds``, ``missing_seconds``, ``gap_runs`` (runs of missing
    seconds inside the span), ``rows_total``, ``repeated_rows`` and
    ``coverage`` (``sampled_seconds / span_s``).

    Work is keyed on ``(session_id, t_s)`` until the last combine, so a hot
    session spreads over all tasks. A gap run starts after every sampled
    second whose next second has no sample, except the last one. To see that,
    each sample also counts as a follower of the second before its own.
    """
    seconds = F.array(
        F.struct(F.col("t_s").alias("t_s"), F.lit(1).alias("n")), F.struct((F.col("t_s") - 1).alias("t_s"), F.lit(0).alias("n"))
    )
    marked = (
        telemetry.select("session_id", F.inline(seconds))
        .groupBy("session_id", "t_s")
        .agg(F.sum("n").alias("_c"), F.min("n").alias("_least"))
        .where(F.col("_c") > 0)
    )
    agg = marked.groupBy("session_id").agg(
        F.min("t_s").alias("t_min"),
        F.max("t_s").alias("t_max"),
        F.count(F.lit(1)).alias("sampled_seconds"),
        F.count_if(F.col("_least") == 1).alias("_ends"),
        F.sum("_c").cast("bigint").alias("rows_total"),
    )
    span = F.col("t_max") - F.col("t_min") + 1
    return agg.select(
        "session_id",
        "t_min",
        "t_max",
        span.alias("span_s"),
        "sampled_seconds",
        (span - F.col("sampled_seconds")).alias("missing_seconds"),
        (F.col("_ends") - 1).alias("gap_runs"),
        "rows_total",
        (F.col("rows_total") - F.col("sampled_seconds")).alias("repeated_rows"),
        (F.col("sampled_seconds") / span).alias("coverage"),
    )
