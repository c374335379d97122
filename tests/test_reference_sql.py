"""Every job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from sortie.plans import drilldown, feed, fleet, loading, scoring, trends
from tests.conftest import duckdb_rows, rows_of

JOBS = [
    (scoring, name)
    for name in (
        "sessions_table",
        "session_metrics",
        "reliability_score",
        "score_penalties",
        "risk_classes",
        "risk_thresholds",
        "worst_sessions",
        "session_scoring_run",
        "fleet_summary",
        "metrics_csv_roundtrip",
        "session_metrics_custom_thresholds",
        "risk_classes_custom_fractions",
        "reason_by_risk_class",
        "degradation_onset",
        "weak_subsystems",
    )
] + [
    (fleet, name)
    for name in (
        "fleet_filter",
        "filter_facets",
        "fleet_kpis",
        "risk_distribution",
        "failure_reason_share",
        "median_ttf_by_reason",
        "failure_correlation",
        "score_histogram",
        "rolling_failure_rate",
        "session_ranking",
        "view_worst_sessions",
        "view_class_reasons",
    )
] + [
    (drilldown, name)
    for name in (
        "session_time_bounds",
        "focus_windows",
        "request_windows",
        "window_slice",
        "event_timeline",
        "threshold_overlay",
        "window_event_counts",
        "important_rows",
        "window_export",
        "session_card",
        "session_telemetry",
        "worst_session_drilldown",
        "failure_context_windows",
        "session_drilldown",
    )
] + [
    (feed, name)
    for name in (
        "normalize_samples",
        "event_labels",
        "failure_latch",
        "sample_flags",
        "key_violations",
        "manifest_entries",
        "manifest_reconciliation",
        "feed_table_rebuild",
        "sample_coverage",
        "degradation_episodes",
        "feed_repair_load",
    )
] + [
    (trends, name) for name in ("failure_survival", "failure_rate_by_level", "batch_reliability")
] + [(loading, "manifest_scan")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(getattr(module, name)(spark, data_dir).collect())
    expected = duckdb_rows(data_dir, getattr(module, name.upper() + "_SQL"))
    assert len(got) == len(expected)
    assert got == expected
