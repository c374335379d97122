"""Streaming jobs run to completion over the files present now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortie.operators.standing import FleetStanding
from sortie.plans import scoring
from sortie.runtime import output_dir
from sortie.sources import manifests, tables
from sortie.streaming import sessions as session_stream
from sortie.streaming import triage, uploads


def streaming_batch_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the upload files as a stream (available-now) and return the merged telemetry."""
    out = out_dir or output_dir(spark, "upload_stream")
    query = uploads.start_upload_stream(
        spark, tables.table_glob(data_dir, "log_files"), f"{out}/store", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return uploads.merged_telemetry(spark, f"{out}/store")


def streaming_session_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the sample feed into the sessions table (available-now) and return it."""
    out = out_dir or output_dir(spark, "session_stream")
    query = session_stream.start_session_stream(
        spark, tables.table_glob(data_dir, "telemetry_samples"), f"{out}/store", f"{out}/checkpoint"
    )
    query.awaitTermination()
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir))
    return session_stream.current_sessions(spark, f"{out}/store", stamps)


def upload_triage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the fleet once, then class uploaded sessions against its boundaries as their logs arrive."""
    out = out_dir or output_dir(spark, "upload_triage")
    standing = FleetStanding.store(scoring.session_scoring_run(spark, data_dir, f"{out}/fleet"), f"{out}/standing")
    query = triage.start_triage_stream(
        spark, tables.table_glob(data_dir, "log_files"), f"{out}/store", f"{out}/checkpoint", standing
    )
    query.awaitTermination()
    return triage.triage_table(spark, f"{out}/store").read()
