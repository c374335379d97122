"""Class sessions as their logs arrive, against a fleet that was calibrated before.

Every micro-batch of the upload stream scores the sessions of the batches it touched. Two stored tables
keep what is known: ``uploads`` has each session's score in every loaded batch that holds it, and
``triage`` the score that counts, that of the latest such batch, with its class. When a late file turns
a batch into a rejected one, its sessions fall back to an earlier batch or leave the table. Only the
buckets of sessions that a micro-batch touched are read and written, and a replayed micro-batch gives
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortie.operators import batches, scoring, sessions
from sortie.operators.standing import FleetStanding
from sortie.runtime import reliable_checkpoint
from sortie.sources.keyed import KeyedTable
from sortie.streaming import uploads

SCORES_DDL = "session_id STRING, had_fail INT, fail_reason STRING, reliability_score DOUBLE"


def triage_table(spark: SparkSession, store: str) -> KeyedTable:
    """One row per uploaded session."""
    return KeyedTable(spark, f"{store}/triage", f"{SCORES_DDL}, risk_class STRING, worse_share DOUBLE")


def update_triage(spark: SparkSession, store: str, standing: FleetStanding, touched: list[int]) -> None:
    """Bring the triage table up to date after the batches ``touched`` were loaded, extended or rejected."""
    history = KeyedTable(spark, f"{store}/uploads", f"{SCORES_DDL}, batch_id BIGINT")
    of_these = F.col("batch_id").isin(touched)
    # A rejected batch keeps its earlier files, which tell whose rows it takes back.
    stored = spark.read.schema(batches.STORED_TELEMETRY_DDL).parquet(f"{store}/telemetry").where(of_these)
    loaded = spark.read.parquet(f"{store}/status").where(of_these & (F.col("status") == "loaded")).select("batch_id")
    metrics = sessions.session_metrics(stored, keys=("batch_id", "session_id"))
    scored = reliable_checkpoint(scoring.add_reliability_score(metrics).select(*history.columns))
    affected = scored.select("session_id").distinct()
    earlier = history.read_sessions(affected).where(~of_these)
    known = reliable_checkpoint(scored.join(loaded, "batch_id", "left_semi").select(*history.columns).unionByName(earlier))
    gone = affected.join(known, "session_id", "left_anti")
    history.replace(known, gone)
    latest = known.groupBy("session_id").agg(F.max_by(F.struct(*known.columns), "batch_id").alias("row")).select("row.*")
    triage_table(spark, store).replace(standing.place(latest), gone)


def start_triage_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, standing: FleetStanding, available_now: bool = True
) -> StreamingQuery:
    """Load the upload files arriving in ``source`` and keep the triage table under ``store`` current."""
    return uploads.start_upload_stream(
        spark, source, store, checkpoint, available_now=available_now,
        then=lambda session, touched: update_triage(session, store, standing, touched),
    )
