"""Per-sample operators: missing-value normalisation, labels, latch and flags.

All are narrow (no shuffle) except the failure latch, which needs each
session's first failure and joins it back to the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.config import DEFAULT_THRESHOLDS, EVENT_FAIL, SENSOR_COLUMNS, TELEMETRY_COLUMNS, Thresholds
from sortie.functions import columns as C

# Parts over which a session's samples are spread in joins on the session.
SPREAD = 32


def normalize_samples(telemetry: DataFrame) -> DataFrame:
    """NaN readings become NULL and a missing failure reason becomes ``""``.

    One row per input row; ids, times and labels are left exactly as written
    and out-of-range readings are kept.
    """
    cols = []
    for c in TELEMETRY_COLUMNS:
        if c in SENSOR_COLUMNS:
            cols.append(C.reading(c).alias(c))
        elif c == "fail_reason":
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return telemetry.select(*cols)


def event_labels(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Relabel each sample from its sensors (temperature, then link, then battery)."""
    return telemetry.select("session_id", "t_s", C.sensor_label(thresholds).alias("label"))


def sample_flags(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The per-sample predicates every report uses; no flag is ever NULL."""
    return telemetry.select(
        "session_id",
        "t_s",
        C.is_fail().alias("is_fail"),
        C.is_warn().alias("is_warn"),
        C.event_bucket().alias("bucket"),
        C.battery_sag(thresholds).alias("battery_sag"),
        C.link_drop(thresholds).alias("link_drop"),
        C.overheat(thresholds).alias("overheat"),
    )


def join_per_session(telemetry: DataFrame, facts: DataFrame, keys: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Left-join one row of ``facts`` per session to its samples.

    Samples are spread over ``SPREAD`` parts by their time and the facts
    repeated for each part, so no task gets all samples of a long session.
    """
    parts = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    samples = telemetry.withColumn("_part", F.pmod(F.hash("t_s"), F.lit(SPREAD)))
    return samples.join(parts, [*keys, "_part"], "left").drop("_part")


def failure_latch(
    telemetry: DataFrame,
    trigger: Column | None = None,
    reason: Column | None = None,
    keys: tuple[str, ...] = ("session_id",),
) -> DataFrame:
    """From each session's first trigger row on, every sample is FAIL with one reason.

    ``trigger`` defaults to ``event == 'FAIL'`` and ``reason`` to the row's
    ``fail_reason`` (NULL read as ``""``). The latch time and reason are found
    with one aggregate per session over the trigger rows and joined back
    (see :func:`join_per_session`).
    """
    trigger = C.is_fail() if trigger is None else F.coalesce(trigger, F.lit(False))
    reason = F.coalesce(F.col("fail_reason"), F.lit("")) if reason is None else F.coalesce(reason, F.lit(""))
    latches = (
        telemetry.where(trigger)
        .groupBy(*keys)
        .agg(F.min("t_s").alias("_latch_t"), F.min(F.struct(F.col("t_s"), reason.alias("r")))["r"].alias("_latch_reason"))
    )
    joined = join_per_session(telemetry, latches, keys)
    latched = F.col("_latch_t").isNotNull() & (F.col("t_s") >= F.col("_latch_t"))
    out_cols = []
    for c in telemetry.columns:
        if c == "event":
            out_cols.append(F.when(latched, F.lit(EVENT_FAIL)).otherwise(F.col("event")).alias("event"))
        elif c == "fail_reason":
            out_cols.append(F.when(latched, F.col("_latch_reason")).otherwise(F.lit("")).alias("fail_reason"))
        else:
            out_cols.append(F.col(c))
    if "fail_reason" not in telemetry.columns:
        out_cols.append(F.when(latched, F.col("_latch_reason")).otherwise(F.lit("")).alias("fail_reason"))
    return joined.select(*out_cols)
