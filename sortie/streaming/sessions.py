"""Keep the sessions table current while samples stream in.

The per-session facts (last second, first failure and its reason) are
maxima and minima, so they are kept by Structured Streaming's stateful
aggregation, which survives restarts through its checkpoint. Each
micro-batch emits the sessions it changed (update mode), and they replace
their rows in a stored table that has one row per session. A replayed
micro-batch brings the same rows and so changes nothing, and repeated or late
samples never change a maximum or minimum wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortie.functions import columns as C
from sortie.sources.keyed import KeyedTable

TELEMETRY_DDL = (
    "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, "
    "cpu_load_pct DOUBLE, link_q DOUBLE, event STRING, fail_reason STRING"
)
SESSIONS_DDL = "session_id STRING, duration_s BIGINT, had_fail INT, fail_reason STRING, first_fail_t_s BIGINT"


def session_state(samples: DataFrame) -> DataFrame:
    """Per-session aggregate kept in the streaming state."""
    fail = C.is_fail()
    first = F.min(F.when(fail, F.struct(F.col("t_s"), F.coalesce(F.col("fail_reason"), F.lit("")).alias("r"))))
    return samples.groupBy("session_id").agg(F.max("t_s").alias("t_max"), first.alias("first_fail"))


def sessions_store(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/sessions", SESSIONS_DDL)


def start_session_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start upserting session summaries from the sample files arriving in ``source``."""
    samples = spark.readStream.schema(TELEMETRY_DDL).parquet(source)

    def apply(changed: DataFrame, epoch_id: int) -> None:
        rows = changed.select(
            "session_id",
            (F.col("t_max") + 1).alias("duration_s"),
            F.col("first_fail").isNotNull().cast("int").alias("had_fail"),
            F.coalesce(F.col("first_fail.r"), F.lit("")).alias("fail_reason"),
            F.col("first_fail.t_s").alias("first_fail_t_s"),
        )
        sessions_store(changed.sparkSession, store).replace(rows)

    writer = (
        session_state(samples)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, store: str, stamps: DataFrame | None = None) -> DataFrame:
    """The stored sessions with their ``generated_at``, in the sessions-table layout."""
    table = sessions_store(spark, store).read()
    if stamps is None:
        return table.withColumn("generated_at", F.lit(""))
    joined = table.join(stamps.withColumnRenamed("generated_at", "_gen"), "session_id", "left")
    return joined.withColumn("generated_at", F.coalesce("_gen", F.lit(""))).drop("_gen")
