"""Per-session facts that can be added up, so that new samples never need the old ones again.

Everything in the sessions table and its features is a count, a maximum or a least value. These are
kept as such. The facts of two sets of samples combine into the facts of both, and the finished columns
are derived from them when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import DEFAULT_THRESHOLDS, Thresholds
from sortie.functions import columns as C
from sortie.operators.sessions import METRICS_COLUMNS
from sortie.runtime import reliable_checkpoint
from sortie.sources.keyed import KeyedTable

COUNTS = ("rows_total", "warnings", "battery_sags", "link_drops", "overheats")
FACTS_DDL = (
    "session_id STRING, t_max BIGINT, first_fail STRUCT<t_s: BIGINT, reason: STRING>, "
    "rows_total BIGINT, warnings BIGINT, battery_sags BIGINT, link_drops BIGINT, overheats BIGINT"
)


def session_facts(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The facts of every session in ``telemetry``."""
    fail = F.struct(F.col("t_s"), F.coalesce(F.col("fail_reason"), F.lit("")).alias("reason"))
    conditions = (F.lit(True), C.is_warn(), C.battery_sag(thresholds), C.link_drop(thresholds), C.overheat(thresholds))
    return telemetry.groupBy("session_id").agg(
        F.max("t_s").alias("t_max"), F.min(F.when(C.is_fail(), fail)).alias("first_fail"), *[F.count_if(c).alias(n) for n, c in zip(COUNTS, conditions)]
    )


def combine_facts(facts: DataFrame) -> DataFrame:
    """One row per session from several."""
    return facts.groupBy("session_id").agg(F.max("t_max").alias("t_max"), F.min("first_fail").alias("first_fail"), *[F.sum(n).alias(n) for n in COUNTS])


def metrics_from_facts(facts: DataFrame, stamps: DataFrame | None = None) -> DataFrame:
    """The session metrics, equal to those of :func:`sortie.operators.sessions.session_metrics` over all samples."""
    stamped = facts.withColumn("generated_at", F.lit("")) if stamps is None else facts.join(stamps, "session_id", "left")
    share = lambda n: F.coalesce(C.safe_ratio(F.col(n), F.col("rows_total")), F.lit(0.0))
    return stamped.select(
        "session_id",
        (F.col("t_max") + 1).alias("duration_s"),
        F.col("first_fail").isNotNull().cast("int").alias("had_fail"),
        F.coalesce("first_fail.reason", F.lit("")).alias("fail_reason"),
        F.col("first_fail.t_s").alias("first_fail_t_s"),
        F.coalesce("generated_at", F.lit("")).alias("generated_at"),
        "rows_total",
        share("warnings").alias("warning_density"),
        share("battery_sags").alias("battery_sag_pct"),
        share("link_drops").alias("link_drop_pct"),
        share("overheats").alias("overheat_pct"),
        F.col("first_fail.t_s").alias("time_to_first_fail_s"),
    ).select(*METRICS_COLUMNS)


class FactsStore:
    """Stored facts to which batches of samples are added, each once.

    Every session remembers the batch it was last changed by, so a batch that
    is added again after a broken run skips the sessions it has reached.
    Batches have rising numbers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, f"{FACTS_DDL}, last_batch BIGINT")

    def add(self, telemetry: DataFrame, batch: int) -> None:
        """Add new samples; only these are read, and only their sessions' buckets are written."""
        new = reliable_checkpoint(session_facts(telemetry))
        known = self.table.read()
        last = known.select(F.col("session_id").alias("known_id"), "last_batch")
        fresh = new.join(last, new.session_id.eqNullSafe(last.known_id), "left").where(F.coalesce("last_batch", F.lit(batch - 1)) < batch).select(*new.columns)
        old = known.join(new.select(F.col("session_id").alias("new_id")), F.col("session_id").eqNullSafe(F.col("new_id")), "left_semi").where(F.col("last_batch") < batch)
        self.table.replace(combine_facts(fresh.unionByName(old.drop("last_batch"))).withColumn("last_batch", F.lit(batch).cast("long")))

    def metrics(self, stamps: DataFrame | None = None) -> DataFrame:
        return metrics_from_facts(self.table.read(), stamps)
