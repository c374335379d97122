"""Continuous loading of uploaded session files.

Upload rows ``(path, batch_id, uploaded_at, content)`` are read as a file
stream. Each micro-batch stores the files that arrived, then re-validates
every batch it touched over all of that batch's files seen so far, so a late
file can turn a loaded batch into a rejected one. Per-batch status,
telemetry and sessions are written with dynamic partition overwrite, which
makes a replayed micro-batch rewrite the same partitions (exactly-once
output on restart). The merged tables keep, per session, the rows of its
latest loaded batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortie.config import TELEMETRY_COLUMNS
from sortie.operators import batches
from sortie.runtime import reliable_checkpoint
from sortie.sources import raw_logs

LOG_FILES_DDL = "path STRING, batch_id BIGINT, uploaded_at TIMESTAMP, content STRING"
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def _apply_uploads(store: str, then: Callable[[SparkSession, list[int]], object] | None = None):
    def apply(arrived: DataFrame, epoch_id: int) -> None:
        spark = arrived.sparkSession
        arrived.write.mode("overwrite").partitionBy("batch_id").parquet(f"{store}/arrived/epoch={epoch_id}")
        # No more ids than one micro-batch has batches; as literals they prune the partitions read.
        touched = [r["batch_id"] for r in arrived.select("batch_id").distinct().collect()]
        seen = spark.read.schema(f"{LOG_FILES_DDL}, epoch BIGINT").parquet(f"{store}/arrived").where(F.col("batch_id").isin(touched))
        files = raw_logs.classify_files(seen.dropDuplicates(["path"]).drop("epoch"))
        lines = reliable_checkpoint(raw_logs.parse_session_lines(files.where(F.col("is_session_file"))))
        status = reliable_checkpoint(batches.batch_status(files, lines))
        status.write.mode("overwrite").options(**_DYNAMIC).partitionBy("batch_id").parquet(f"{store}/status")
        telemetry = batches.loaded_telemetry(lines, status)
        telemetry.write.mode("overwrite").options(**_DYNAMIC).partitionBy("batch_id").parquet(f"{store}/telemetry")
        summary = batches.batch_sessions(telemetry, status)
        summary.write.mode("overwrite").options(**_DYNAMIC).partitionBy("batch_id").parquet(f"{store}/sessions")
        if then is not None:
            then(spark, touched)

    return apply


def start_upload_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    then: Callable[[SparkSession, list[int]], object] | None = None,
) -> StreamingQuery:
    """Start loading upload files from ``source`` into ``store``.

    Progress is kept in ``checkpoint``; restarting with the same folders
    resumes after the last committed micro-batch without losing or doubling
    rows. ``available_now`` processes what has arrived and stops. ``then`` is
    called at the end of each micro-batch with the ids of the batches it
    touched, and again if that micro-batch is replayed.
    """
    stream = spark.readStream.schema(LOG_FILES_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(_apply_uploads(store, then)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _loaded_only(spark: SparkSession, store: str, table: str) -> DataFrame:
    status = spark.read.parquet(f"{store}/status").where(F.col("status") == "loaded").select("batch_id")
    reader = spark.read.schema(batches.STORED_TELEMETRY_DDL) if table == "telemetry" else spark.read
    return reader.parquet(f"{store}/{table}").join(status, "batch_id", "left_semi")


def merged_telemetry(spark: SparkSession, store: str) -> DataFrame:
    """Per session, the rows of its latest loaded batch, with ``batch_id``."""
    merged = batches.latest_per_session(_loaded_only(spark, store, "telemetry"))
    return merged.select(*TELEMETRY_COLUMNS, "batch_id")


def merged_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Sessions rows matching :func:`merged_telemetry`."""
    return batches.latest_per_session(_loaded_only(spark, store, "sessions"))
