"""How readings and failures develop: rollups for charts, survival, failure levels and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.functions import columns as C
from sortie.operators.labels import join_per_session
from sortie.operators.ordering import running_sums
from sortie.runtime import reliable_checkpoint

SIGNALS = ("voltage_v", "temp_c", "link_q")
LIMIT = 1_000_000  # readings beyond this are faulty

ROLLUP_KEYS = ("session_id", "width_s", "start_t_s")


def _start(time: str, width_s: int):
    return (F.floor(F.col(time) / width_s) * width_s).cast("bigint")


def rollup_parts(telemetry: DataFrame, width_s: int) -> DataFrame:
    """Counts, bounds and sums of every interval; they can be combined into longer intervals."""
    stats = [f(C.reading(c)).alias(f"{c}_{n}") for c in SIGNALS for n, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count))]
    return telemetry.groupBy("session_id", F.lit(width_s).cast("bigint").alias("width_s"), _start("t_s", width_s).alias("start_t_s")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(C.is_warn()).alias("warn_samples"), F.count_if(C.is_fail()).alias("fail_samples"), *stats
    )


def widen(parts: DataFrame, width_s: int) -> DataFrame:
    """The intervals of ``parts`` combined into longer ones of ``width_s``, a multiple of their width."""
    combine = lambda c: (F.min if c.endswith("_min") else F.max if c.endswith("_max") else F.sum)(c).alias(c)
    return parts.groupBy("session_id", F.lit(width_s).cast("bigint").alias("width_s"), _start("start_t_s", width_s).alias("start_t_s")).agg(
        *[combine(c) for c in parts.columns if c not in ROLLUP_KEYS]
    )


def finish_rollup(parts: DataFrame) -> DataFrame:
    """Rollup rows with means instead of sums."""
    signal = lambda c: (F.col(f"{c}_min"), F.try_divide(f"{c}_sum", f"{c}_n").alias(f"{c}_mean"), F.col(f"{c}_max"))
    return parts.select(*ROLLUP_KEYS, "samples", "warn_samples", "fail_samples", *[x for c in SIGNALS for x in signal(c)])


def failure_survival(bounds: DataFrame) -> DataFrame:
    """Estimated share of sessions still without failure after each time at which one failed.

    ``bounds`` has each session's ``t_max`` and ``fail_t``. A session is at
    risk until it fails or ends healthy. Shares are multiplied as sums of
    logarithms, so the times can be spread over tasks.
    """
    ends = bounds.groupBy(F.coalesce("fail_t", "t_max").alias("t_s")).agg(F.count(F.lit(1)).alias("ended"), F.count("fail_t").alias("failures"))
    counted = running_sums(ends, [F.col("t_s")], {"so_far": F.col("ended")})
    total = bounds.count()
    at_risk = counted.where("failures > 0").select("t_s", (F.lit(total) - F.col("so_far") + F.col("ended")).alias("at_risk"), "failures")
    every = F.col("failures") == F.col("at_risk")
    kept = running_sums(at_risk, [F.col("t_s")], {"_log": F.when(every, 0.0).otherwise(F.log1p(-F.col("failures") / F.col("at_risk")))})
    return kept.select("t_s", "at_risk", "failures", F.when(every, 0.0).otherwise(F.exp("_log")).alias("survival"))


def failure_rate_by_level(telemetry: DataFrame, bounds: DataFrame) -> DataFrame:
    """Seconds flown and failures at every level of battery, link and temperature before a session's failure."""
    usable = lambda c: F.when(F.abs(C.reading(c)) <= LIMIT, F.col(c))
    levels = {
        "voltage_v": F.floor(5 * F.min(usable("voltage_v"))),
        "link_q": F.floor(20 * F.min(usable("link_q"))),
        "temp_c": F.floor(F.max(usable("temp_c")) / 5),
    }
    before = join_per_session(telemetry, bounds.select("session_id", "fail_t")).where("fail_t is null or t_s < fail_t")
    seconds = before.groupBy("session_id", "t_s").agg(F.count("fail_t").alias("failed"), *[c.cast("bigint").alias(n) for n, c in levels.items()])
    long = seconds.unpivot(["session_id", "t_s", "failed"], list(levels), "signal", "level").where("level is not null")
    held = reliable_checkpoint(long.groupBy("session_id", "signal", "level").agg(F.count(F.lit(1)).alias("seconds"), F.max("t_s").alias("last"), F.max("failed").alias("failed")))
    last = held.where("failed > 0").groupBy("session_id", "signal").agg(F.max(F.struct("last", "level"))["level"].alias("level"))
    failures = last.groupBy("signal", "level").agg(F.count(F.lit(1)).alias("failures"))
    flown = held.groupBy("signal", "level").agg(F.sum("seconds").alias("seconds")).join(failures, ["signal", "level"], "left").fillna(0, ["failures"])
    return flown.select("signal", "level", "seconds", "failures", (3600.0 * F.col("failures") / F.col("seconds")).alias("failures_per_hour"))


def batch_reliability(fleet: DataFrame, manifests: DataFrame) -> DataFrame:
    """Sessions, missing logs, failures and scores of every manifest batch, and the failure rate of those before.

    A session belongs to the latest batch that lists it.
    """
    listed = manifests.select("batch_id", F.explode(F.array_distinct(F.transform("sessions", lambda s: s["session_id"]))).alias("session_id")).dropna()
    known = listed.join(fleet.select("session_id", "had_fail", "reliability_score", "risk_class"), "session_id", "left")
    latest = listed.groupBy("session_id").agg(F.max("batch_id").alias("batch_id")).withColumn("own", F.lit(True))
    own = F.col("own") & F.col("had_fail").isNotNull()
    counts = known.join(latest, ["session_id", "batch_id"], "left").groupBy("batch_id").agg(
        F.count_if(own).alias("sessions"), F.count_if(F.col("had_fail").isNull()).alias("missing_logs"), F.count_if(own & (F.col("had_fail") == 1)).alias("failures"),
        F.avg(F.when(own, F.col("reliability_score"))).alias("mean_score"), F.count_if(own & (F.col("risk_class") == "HIGH")).alias("high_risk"))
    every = manifests.select("batch_id").join(counts, "batch_id", "left").fillna(0, ["sessions", "missing_logs", "failures", "high_risk"])
    summed = running_sums(every, [F.col("batch_id")], {"all_sessions": F.col("sessions"), "all_failures": F.col("failures")})
    rate = lambda failures, sessions: F.coalesce(C.safe_ratio(failures, sessions), F.lit(0.0))
    return summed.select(
        "batch_id", "sessions", "missing_logs", "failures", rate(F.col("failures"), F.col("sessions")).alias("failure_rate"), "mean_score", "high_risk",
        rate(F.col("all_failures") - F.col("failures"), F.col("all_sessions") - F.col("sessions")).alias("earlier_failure_rate"))
