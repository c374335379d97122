"""Eight hand-written sessions with known features, scores, classes and reports.

The sessions are made up for the test. They are uploaded as one CSV file per
session and go through the raw parser, so loading is exercised too.
"""

from __future__ import annotations

import pytest

from sortie.operators import batches, fleet, ordering, scoring, sessions
from sortie.sources import raw_logs

HEADER = "session_id,t_s,voltage_v,current_a,temp_c,cpu_load_pct,link_q,event,fail_reason"
ROWS = """S001,0,16.8,18,30,55,0.92,OK,
S001,1,13.2,18,85,55,0.45,OK,
S002,0,16.8,18,30,55,0.92,OK,
S002,1,16.7,18,30,55,0.40,WARN_LINK,
S002,2,13.0,18,30,55,0.92,WARN_BATTERY,
S002,3,16.5,18,30,55,0.92,OK,
S003,0,16.8,18,80,55,0.92,OK,
S003,1,16.7,18,90,55,0.92,WARN_TEMP,
S003,2,16.6,18,95,55,0.92,FAIL,overheat
S003,3,16.5,18,96,55,0.92,FAIL,unknown
S004,0,12.5,18,90,55,0.30,WARN_TEMP,
S004,1,12.5,18,90,55,0.30,WARN_TEMP,
S004,2,12.5,18,90,55,0.30,WARN_TEMP,
S004,3,12.5,18,90,55,0.30,FAIL,battery_sag
S005,5,bad,18,NaN,55,,BOOT,
S005,9,16.8,18,30,55,0.92,OK,
S006,0,16.8,18,30,55,0.92,FAIL,
S006,1,16.8,18,30,55,0.92,FAIL,link_drop
S007,0,16.8,18,30,55,0.92,OK,
S007,1,16.8,18,30,55,0.92,FAIL,overheat
S008,0,16.8,18,30,55,0.92,OK,
S008,1,16.8,18,30,55,0.92,FAIL,link_drop"""

# session: duration, rows, first fail, reason, warn, battery, link, heat, score, rank, class, rolling rate
EXPECTED = {
    "S001": (2, 2, None, "", 0.0, 0.0, 0.0, 0.0, 100.0, 7, "LOW", 0.0),
    "S002": (4, 4, None, "", 0.5, 0.25, 0.25, 0.0, 71.25, 6, "LOW", 0.0),
    "S003": (4, 4, 2, "overheat", 0.25, 0.0, 0.0, 0.75, 18.75, 2, "HIGH", 1 / 3),
    "S004": (4, 4, 3, "battery_sag", 0.75, 1.0, 1.0, 1.0, 0.0, 1, "HIGH", 1 / 2),
    "S005": (10, 2, None, "", 0.0, 0.0, 0.0, 0.0, 100.0, 8, "LOW", 2 / 5),
    "S006": (2, 2, 0, "", 0.0, 0.0, 0.0, 0.0, 40.0, 3, "MEDIUM", 1 / 2),
    "S007": (2, 2, 1, "overheat", 0.0, 0.0, 0.0, 0.0, 40.0, 4, "MEDIUM", 4 / 7),
    "S008": (2, 2, 1, "link_drop", 0.0, 0.0, 0.0, 0.0, 40.0, 5, "LOW", 5 / 7),
}


@pytest.fixture(scope="module")
def telemetry(spark):
    by_session: dict[str, list[str]] = {}
    for line in ROWS.splitlines():
        by_session.setdefault(line.split(",")[0], []).append(line)
    files = [(1, f"incoming/b1/{sid}.csv", "\n".join([HEADER, *lines]) + "\n") for sid, lines in by_session.items()]
    df = spark.createDataFrame(files, "batch_id BIGINT, path STRING, content STRING")
    lines = raw_logs.parse_session_lines(raw_logs.classify_files(df).where("is_session_file"))
    status = batches.batch_status(raw_logs.classify_files(df), lines)
    assert [r["status"] for r in status.collect()] == ["loaded"]
    return batches.loaded_telemetry(lines, status).drop("batch_id").cache()


@pytest.fixture(scope="module")
def calibrated(telemetry):
    metrics = scoring.add_reliability_score(sessions.session_metrics(telemetry))
    return ordering.risk_classes(metrics)


@pytest.fixture(scope="module")
def kept(spark, calibrated):
    views = spark.createDataFrame(
        [(1, "all", None, None, None, False, None)],
        "view_id BIGINT, view_name STRING, risk_classes ARRAY<STRING>, min_score DOUBLE, max_score DOUBLE, "
        "failed_only BOOLEAN, fail_reasons ARRAY<STRING>",
    )
    return fleet.apply_views(calibrated.table, views).cache()


def test_features_scores_and_classes(calibrated):
    rows = {r["session_id"]: r for r in calibrated.table.collect()}
    assert set(rows) == set(EXPECTED)
    for sid, exp in EXPECTED.items():
        r = rows[sid]
        got = (
            r["duration_s"], r["rows_total"], r["first_fail_t_s"], r["fail_reason"], r["warning_density"],
            r["battery_sag_pct"], r["link_drop_pct"], r["overheat_pct"], r["reliability_score"],
            r["class_rank"], r["risk_class"],
        )
        assert got == pytest.approx(exp[:11]) or got == exp[:11], sid
    assert calibrated.threshold_high == 18.75
    assert calibrated.threshold_medium == 40.0


def test_kpis(spark, kept):
    views = kept.select("view_id").distinct()
    k = fleet.fleet_kpis(kept, views).first()
    assert (k["sessions"], k["failures"]) == (8, 5)
    assert k["failure_rate"] == pytest.approx(0.625)
    assert k["mttf_s"] == pytest.approx(1.4)
    assert k["worst_score"] == 0.0


def test_reason_shares_and_medians(kept):
    shares = {r["fail_reason"]: r["share"] for r in fleet.failure_reason_share(kept).collect()}
    assert shares == {"overheat": 0.5, "battery_sag": 0.25, "link_drop": 0.25}
    medians = {r["fail_reason"]: r["median_ttf_s"] for r in fleet.median_ttf_by_reason(kept).collect()}
    assert medians == {"overheat": 1.5, "battery_sag": 3.0, "link_drop": 1.0}


def test_correlations(kept):
    got = {r["feature"]: r["correlation"] for r in fleet.failure_correlation(kept).collect()}
    assert got["battery_sag_pct"] == pytest.approx(0.171550, abs=1e-6)
    assert got["link_drop_pct"] == pytest.approx(0.171550, abs=1e-6)
    assert got["overheat_pct"] == pytest.approx(0.441250, abs=1e-6)
    assert got["warning_density"] == pytest.approx(0.059235, abs=1e-6)


def test_histogram(kept):
    got = {r["bin"]: r["sessions"] for r in fleet.score_histogram(kept).collect()}
    assert got == {0: 1, 4: 1, 10: 3, 17: 1, 24: 2}


def test_rolling_rate(kept):
    got = {r["session_id"]: r["rolling_fail_rate"] for r in fleet.rolling_failure_rate(kept).collect()}
    assert got == pytest.approx({sid: exp[11] for sid, exp in EXPECTED.items()})
