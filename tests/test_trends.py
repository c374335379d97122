"""Rollups and the way from uploads to reports, against their reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from sortie.plans import fleet, loading, log_dashboard, trends
from sortie.sources import versioned
from tests.conftest import duckdb_rows, rows_of

REPORTS = {
    "kpi": f"UNPIVOT (SELECT view_id, sessions::DOUBLE AS sessions, failures::DOUBLE AS failures, failure_rate, mttf_s, worst_score FROM ({fleet.FLEET_KPIS_SQL})) "
           "ON COLUMNS(* EXCLUDE view_id) INTO NAME item VALUE value",
    "risk_class": f"SELECT view_id, risk_class, sessions FROM ({fleet.RISK_DISTRIBUTION_SQL})",
    "reason_share": f"SELECT view_id, fail_reason, share FROM ({fleet.FAILURE_REASON_SHARE_SQL})",
    "median_ttf": f"SELECT view_id, fail_reason, median_ttf_s FROM ({fleet.MEDIAN_TTF_BY_REASON_SQL})",
    "correlation": f"SELECT view_id, feature, correlation FROM ({fleet.FAILURE_CORRELATION_SQL})",
    "score_bin": f"SELECT view_id, bin::TEXT, sessions FROM ({fleet.SCORE_HISTOGRAM_SQL})",
    "trend": f"SELECT view_id, session_id, rolling_fail_rate FROM ({fleet.ROLLING_FAILURE_RATE_SQL})",
    "worst": f"SELECT view_id, session_id, reliability_score FROM ({fleet.VIEW_WORST_SESSIONS_SQL})",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rollup(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(trends.telemetry_rollup(spark, data_dir).collect())
    expected = duckdb_rows(data_dir, trends.TELEMETRY_ROLLUP_SQL)
    assert [r[:6] for r in got] == [r[:6] for r in expected]
    for a, b in zip(got, expected):
        assert a[6:] == tuple(x if x is None else pytest.approx(x, abs=2e-6) for x in b[6:])


def test_reports_on_uploads_equal_their_sql(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    got = log_dashboard.logs_to_dashboard(spark, data_dir, workdir).collect()
    con = duckdb.connect()
    samples = loading.stored_telemetry(spark, workdir).read().drop("batch_id").toArrow()
    con.register("telemetry_samples", samples)
    con.execute(f"CREATE VIEW fleet_views AS FROM '{data_dir}/fleet_views.parquet'")
    con.execute("CREATE TABLE flight_manifests (batch_id BIGINT, generated_at TEXT, sessions STRUCT(session_id TEXT, duration_s BIGINT, file TEXT)[])")
    assert {r["report"] for r in got} <= set(REPORTS)
    for name, sql in REPORTS.items():
        known = {(r["view_id"], r["item"]): r["value"] for r in got if r["report"] == name}
        expected = {(view, item): value for view, item, value in con.execute(sql).fetchall()}
        if name == "kpi":  # unpivoting leaves missing values out
            known = {k: v for k, v in known.items() if v is not None}
        assert known == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
    before = sorted(map(str, versioned.read_current(spark, f"{workdir}/fleet", "scored_fleet").collect()))
    log_dashboard.logs_to_dashboard(spark, data_dir, workdir)
    assert sorted(map(str, versioned.read_current(spark, f"{workdir}/fleet", "scored_fleet").collect())) == before
