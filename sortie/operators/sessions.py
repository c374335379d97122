"""Session rollups: the sessions table, reliability features and time bounds.

Everything per session comes out of one ``groupBy`` over the samples, so the
feed is scanned once and combined map-side before a single shuffle by
session. A hot session (one holding a large share of all samples) is reduced
to one partial row per map task before the shuffle, so it costs no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import DEFAULT_THRESHOLDS, Thresholds
from sortie.functions import columns as C

SESSIONS_COLUMNS = ("session_id", "duration_s", "had_fail", "fail_reason", "first_fail_t_s", "generated_at")
FEATURE_COLUMNS = ("warning_density", "battery_sag_pct", "link_drop_pct", "overheat_pct")
METRICS_COLUMNS = SESSIONS_COLUMNS + ("rows_total",) + FEATURE_COLUMNS + ("time_to_first_fail_s",)


def session_rollup(
    telemetry: DataFrame,
    keys: tuple[str, ...] = ("session_id",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One row per session with every per-session fact the jobs need.

    Columns: keys, ``t_min``, ``t_max``, ``duration_s`` (= max t_s + 1),
    ``first_fail_t_s`` (least t_s of a FAIL row), ``had_fail``,
    ``fail_reason`` (reason on a FAIL row at the first failure, NULL read as
    ``""``; the least such reason when FAIL rows at that second disagree),
    ``rows_total``, the four feature fractions and the first second at which
    each sensor breached its threshold. Spark computes only those that are used.
    """
    fail_t = F.when(C.is_fail(), F.col("t_s"))
    agg = telemetry.groupBy(*keys).agg(
        F.min("t_s").alias("t_min"),
        F.max("t_s").alias("t_max"),
        F.min(fail_t).alias("first_fail_t_s"),
        F.min(F.when(C.is_fail(), F.struct(F.col("t_s"), F.coalesce(F.col("fail_reason"), F.lit("")).alias("r"))))[
            "r"
        ].alias("_reason"),
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(C.is_warn()).alias("_warn"),
        F.count_if(C.battery_sag(thresholds)).alias("_battery"),
        F.count_if(C.link_drop(thresholds)).alias("_link"),
        F.count_if(C.overheat(thresholds)).alias("_heat"),
        F.min(F.when(C.battery_sag(thresholds), F.col("t_s"))).alias("first_battery_sag_t_s"),
        F.min(F.when(C.link_drop(thresholds), F.col("t_s"))).alias("first_link_drop_t_s"),
        F.min(F.when(C.overheat(thresholds), F.col("t_s"))).alias("first_overheat_t_s"),
    )
    n = F.col("rows_total")
    return agg.select(
        *keys,
        "t_min",
        "t_max",
        (F.col("t_max") + 1).alias("duration_s"),
        F.col("first_fail_t_s").isNotNull().cast("int").alias("had_fail"),
        F.when(F.col("first_fail_t_s").isNotNull(), F.col("_reason")).otherwise(F.lit("")).alias("fail_reason"),
        "first_fail_t_s",
        "rows_total",
        F.coalesce(C.safe_ratio(F.col("_warn"), n), F.lit(0.0)).alias("warning_density"),
        F.coalesce(C.safe_ratio(F.col("_battery"), n), F.lit(0.0)).alias("battery_sag_pct"),
        F.coalesce(C.safe_ratio(F.col("_link"), n), F.lit(0.0)).alias("link_drop_pct"),
        F.coalesce(C.safe_ratio(F.col("_heat"), n), F.lit(0.0)).alias("overheat_pct"),
        "first_battery_sag_t_s",
        "first_link_drop_t_s",
        "first_overheat_t_s",
    )


def _stamp(rollup: DataFrame, stamps: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    """Attach ``generated_at`` from per-session stamps; missing gives ``""``."""
    if stamps is None:
        return rollup.withColumn("generated_at", F.lit(""))
    joined = rollup.join(stamps.withColumnRenamed("generated_at", "_gen"), list(keys), "left")
    return joined.withColumn("generated_at", F.coalesce(F.col("_gen"), F.lit(""))).drop("_gen")


def sessions_table(
    telemetry: DataFrame,
    stamps: DataFrame | None = None,
    keys: tuple[str, ...] = ("session_id",),
) -> DataFrame:
    """The sessions table: duration, failure flag, first failure time and reason, stamp.

    ``stamps`` has ``keys`` plus ``generated_at`` (for example from
    :func:`sortie.sources.manifests.session_stamps`); without it every stamp
    is ``""``.
    """
    rollup = session_rollup(telemetry, keys)
    return _stamp(rollup, stamps, keys).select(*keys, *SESSIONS_COLUMNS[1:])


def session_metrics(
    telemetry: DataFrame,
    stamps: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keys: tuple[str, ...] = ("session_id",),
) -> DataFrame:
    """The sessions table plus sample count and the four reliability features.

    Warning density reads labels (``WARN*``); the three degradation
    fractions read sensors with strict thresholds, so samples after a failure
    still count. All fractions are over every sample of the session.
    """
    rollup = session_rollup(telemetry, keys, thresholds)
    return _stamp(rollup, stamps, keys).select(
        *keys,
        *METRICS_COLUMNS[1:-1],
        F.col("first_fail_t_s").alias("time_to_first_fail_s"),
    )


def add_features(
    sessions: DataFrame, telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Left-join the features onto an existing sessions table, zero-filled.

    A session without samples keeps its row with zero counts and fractions.
    """
    feats = session_rollup(telemetry, ("session_id",), thresholds).select(
        "session_id", "rows_total", *FEATURE_COLUMNS
    )
    out = sessions.join(feats, "session_id", "left").fillna(0, ["rows_total"]).fillna(0.0, list(FEATURE_COLUMNS))
    return out.select(
        *SESSIONS_COLUMNS, "rows_total", *FEATURE_COLUMNS, F.col("first_fail_t_s").alias("time_to_first_fail_s")
    )


def session_time_bounds(telemetry: DataFrame) -> DataFrame:
    """First and last second and first failure second of every session."""
    fail_t = F.when(C.is_fail(), F.col("t_s"))
    return telemetry.groupBy("session_id").agg(
        F.min("t_s").alias("t_min"), F.max("t_s").alias("t_max"), F.min(fail_t).alias("fail_t")
    )


def degradation_onset(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """When each kind of degradation first shows in a session, and how long before the failure.

    Columns: ``first_fail_t_s``, ``first_warning_t_s`` (first ``WARN*``
    label), the first second of each sensor breach (battery sag, link drop,
    overheat; NaN and NULL never breach), ``earliest_breach_t_s`` (the least
    of the three) and ``breach_lead_s`` = ``first_fail_t_s -
    earliest_breach_t_s``. The lead is negative when the first breach came
    after the failure and NULL when either is missing. One aggregate per
    session, combined map-side, so a hot session is no costlier than others.
    """
    def first(cond):
        return F.min(F.when(cond, F.col("t_s")))

    agg = telemetry.groupBy("session_id").agg(
        first(C.is_fail()).alias("first_fail_t_s"),
        first(C.is_warn()).alias("first_warning_t_s"),
        first(C.battery_sag(thresholds)).alias("first_battery_sag_t_s"),
        first(C.link_drop(thresholds)).alias("first_link_drop_t_s"),
        first(C.overheat(thresholds)).alias("first_overheat_t_s"),
    )
    earliest = F.least("first_battery_sag_t_s", "first_link_drop_t_s", "first_overheat_t_s")
    return agg.select(
        "session_id",
        F.col("first_fail_t_s").isNotNull().cast("int").alias("had_fail"),
        "first_fail_t_s",
        "first_warning_t_s",
        "first_battery_sag_t_s",
        "first_link_drop_t_s",
        "first_overheat_t_s",
        earliest.alias("earliest_breach_t_s"),
        (F.col("first_fail_t_s") - earliest).alias("breach_lead_s"),
    )
