"""Streaming jobs survive a restart and converge; plans stay distributed and JVM-side."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortie.operators import ordering
from sortie.plans import drilldown, fleet, loading, scoring
from sortie.sources import manifests, tables
from sortie.streaming import sessions as session_stream
from sortie.streaming import uploads
from tests.conftest import rows_of


def _split(df, key: str, parts: int, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files ordered by ``key`` (arrival order); returns their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(key)))
    out = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def test_session_stream_restarts_and_matches_batch(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.001"
    telemetry = tables.telemetry_samples(spark, data_dir)
    staged = _split(telemetry.withColumn("_o", F.rand(5)), "_o", 3, f"{workdir}/staged")
    source = f"{workdir}/source"
    for i, part in enumerate(staged):
        spark.read.parquet(part).drop("_o").write.mode("append").parquet(source)
        query = session_stream.start_session_stream(spark, source, f"{workdir}/store", f"{workdir}/ck")
        query.awaitTermination()
    # a rerun with nothing new changes nothing
    stored = session_stream.sessions_store(spark, f"{workdir}/store")
    before = stored.folders()
    session_stream.start_session_stream(spark, source, f"{workdir}/store", f"{workdir}/ck").awaitTermination()
    assert stored.folders() == before
    assert stored.read().count() == stored.read().select("session_id").distinct().count()
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir))
    got = session_stream.current_sessions(spark, f"{workdir}/store", stamps)
    expected = scoring.sessions_table(spark, data_dir)
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_upload_stream_restarts_and_matches_merge(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    log_files = tables.log_files(spark, data_dir)
    staged = _split(log_files, "uploaded_at", 3, f"{workdir}/staged")
    source = f"{workdir}/source"
    for part in staged:
        spark.read.parquet(part).write.mode("append").parquet(source)
        uploads.start_upload_stream(spark, source, f"{workdir}/store", f"{workdir}/ck").awaitTermination()
    got = uploads.merged_telemetry(spark, f"{workdir}/store")
    expected = loading.telemetry_session_upsert(spark, data_dir)
    assert rows_of(got.collect()) == rows_of(expected.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [scoring.worst_sessions, fleet.session_ranking, fleet.rolling_failure_rate, drilldown.window_slice]
)
def test_no_python_udfs(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_never_moves_all_rows_to_one_partition(spark, data_root):
    scored = scoring.scored_metrics(tables.telemetry_samples(spark, f"{data_root}/sf0.001"))
    ranked = ordering.positions(scored, [F.col("reliability_score"), F.col("session_id")])
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # the only window runs over per-partition counts, never over sessions
    assert "rangepartitioning" not in plan.lower() or "SinglePartition" not in plan.split("rangepartitioning")[0]


def test_top_k_per_view_is_limited_before_the_shuffle(spark, data_root):
    plan = _plan(fleet.view_worst_sessions(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_fleet_dashboard_panels_match_the_single_reports(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    out = fleet.fleet_dashboard(spark, data_dir, workdir)
    panels = {r["panel"] for r in out.select("panel").distinct().collect()}
    assert {"kpis", "risk_distribution", "failure_reason_share", "class_reasons", "rolling_failure_rate",
            "worst_sessions", "default_drilldown"} <= panels
    for panel, job in (
        ("kpis", fleet.fleet_kpis),
        ("risk_distribution", fleet.risk_distribution),
        ("failure_reason_share", fleet.failure_reason_share),
        ("class_reasons", fleet.view_class_reasons),
        ("median_ttf_by_reason", fleet.median_ttf_by_reason),
    ):
        written = spark.read.parquet(f"{workdir}/{panel}")
        expected = job(spark, data_dir)
        assert rows_of(written.select(*expected.columns).collect()) == rows_of(expected.collect())
        assert out.where(out.panel == panel).count() == expected.count()
