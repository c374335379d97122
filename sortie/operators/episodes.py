"""Degradation over time: unbroken breach episodes, and failures that the sensors bear out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import DEFAULT_THRESHOLDS, DEFAULT_WEIGHTS, Thresholds, Weights
from sortie.functions import columns as C
from sortie.operators import sessions

# Seconds whose runs are found together; longer runs are joined across these blocks.
BLOCK_S = 3600


def _runs(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Join rows (``start``, ``end``, ``severity``) that follow each other without a gap, within ``keys``."""
    w = Window.partitionBy(*keys).orderBy("start")
    begins = F.coalesce(F.col("start") != F.lag("end").over(w) + 1, F.lit(True)).cast("int")
    numbered = rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(w))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("severity").alias("severity")
    ).drop("_run")


def degradation_episodes(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, block_s: int = BLOCK_S) -> DataFrame:
    """Every longest run of consecutive seconds in which a signal is past its threshold.

    A second counts when at least one of its samples breaches; a second
    without samples ends the run. Runs are found inside blocks of ``block_s``
    seconds first, so a very long session spreads over many tasks. Only runs
    that touch a block's edge, two a block at most, are then joined.
    """
    def breach(signal: str, breached: Column, severity: Column) -> Column:
        return F.when(breached, F.struct(F.lit(signal).alias("signal"), severity.alias("severity")))

    breaches = F.array_compact(F.array(
        breach("voltage_v", C.battery_sag(thresholds), -F.col("voltage_v")),
        breach("link_q", C.link_drop(thresholds), -F.col("link_q")),
        breach("temp_c", C.overheat(thresholds), F.col("temp_c")),
    ))
    found = telemetry.select("session_id", "t_s", F.explode(breaches).alias("b"))
    seconds = found.groupBy("session_id", "b.signal", F.col("t_s").alias("start")).agg(F.max("b.severity").alias("severity"))
    block = F.floor(F.col("start") / block_s)
    inside = _runs(seconds.withColumns({"end": F.col("start"), "_block": block}), ("session_id", "signal", "_block"))
    at_edge = (F.pmod("start", F.lit(block_s)) == 0) | (F.pmod(F.col("end") + 1, F.lit(block_s)) == 0)
    runs = inside.where(~at_edge).drop("_block").unionByName(_runs(inside.where(at_edge).drop("_block"), ("session_id", "signal")))
    failures = telemetry.where(C.is_fail()).groupBy("session_id").agg(F.min("t_s").alias("_fail_t"))
    return runs.join(failures, "session_id", "left").select(
        "session_id",
        "signal",
        F.col("start").alias("start_t_s"),
        F.col("end").alias("end_t_s"),
        (F.col("end") - F.col("start") + 1).alias("seconds"),
        F.when(F.col("signal") == "temp_c", F.col("severity")).otherwise(-F.col("severity")).alias("worst_value"),
        F.coalesce(F.col("start") >= F.col("_fail_t"), F.lit(False)).alias("after_failure"),
    )


def weak_subsystems(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Three rows: what battery, link and thermal trouble cost the fleet, and which failures they explain.

    ``points_lost`` sums the subsystem's penalty over all sessions. A failure
    blamed on a subsystem is confirmed when the session breached its threshold
    at or before the first failure.
    """
    fleet = sessions.session_rollup(telemetry, thresholds=thresholds)

    def subsystem(name: str, feature: str, weight: float, reason: str, first_breach: str) -> Column:
        blamed = (F.col("had_fail") == 1) & (F.col("fail_reason") == reason)
        return F.struct(
            F.lit(name).alias("subsystem"),
            F.count_if(F.col(feature) > 0).alias("affected_sessions"),
            F.coalesce(F.sum(F.lit(weight) * F.col(feature)), F.lit(0.0)).alias("points_lost"),
            F.count_if(blamed).alias("blamed_failures"),
            F.count_if(blamed & (F.col(first_breach) <= F.col("first_fail_t_s"))).alias("confirmed_failures"),
        )

    rows = fleet.agg(F.array(
        subsystem("battery", "battery_sag_pct", weights.battery, "battery_sag", "first_battery_sag_t_s"),
        subsystem("link", "link_drop_pct", weights.link, "link_drop", "first_link_drop_t_s"),
        subsystem("thermal", "overheat_pct", weights.temp, "overheat", "first_overheat_t_s"),
    ).alias("rows"))
    return rows.select(F.inline("rows"))
