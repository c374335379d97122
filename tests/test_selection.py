"""Exact selection of boundary sessions, against ranks from a full sort."""

from __future__ import annotations

import random

import pytest

from sortie.config import RiskFractions
from sortie.operators import ordering, selection
from sortie.plans import fleet, scoring

SCORED = "reliability_score double, session_id string, risk int"


def fleets() -> dict[str, list[tuple]]:
    chance = random.Random(6)
    ids = [f"S{k:05d}" for k in range(600)] + ["", " S1", "s1", "é", "日本", "S00001 ", "\U0001f6f0", "S"]
    tied = [(100.0 if chance.random() < 0.4 else 40.0, i, 1) for i in ids]
    return {
        "ties at both boundaries": tied,
        "all equal": [(50.0, i, 1) for i in ids],
        "spread": [(chance.uniform(0, 100), i, 1) for i in ids],
        "equal after rounding": [(70 + chance.random() * 1e-10, i, 1) for i in ids],
        "missing values": [(None if k % 3 else 5.0, i, 1) for k, i in enumerate(ids)] + [(5.0, None, 1)],
        "one": [(3.0, "S1", 1)],
        "none": [],
    }


@pytest.mark.parametrize("few", [1, selection.FEW])
@pytest.mark.parametrize("name", fleets())
def test_classes_equal_those_of_ranks(spark, monkeypatch, name, few):
    monkeypatch.setattr(selection, "FEW", few)
    scored = spark.createDataFrame(fleets()[name], SCORED).repartition(3).cache()
    for fractions in (RiskFractions(), RiskFractions(0.5, 0.1)):
        fast, ranked = ordering.class_sessions(scored, fractions), ordering.risk_classes(scored, fractions)
        order = lambda rows: sorted(rows, key=str)
        assert order(fast.table.collect()) == order(ranked.table.drop("class_rank").collect())
        assert (fast.n_sessions, fast.n_high, fast.n_medium, fast.threshold_high, fast.threshold_medium) == (
            ranked.n_sessions, ranked.n_high, ranked.n_medium, ranked.threshold_high, ranked.threshold_medium)


def test_reports_that_need_only_the_class_do_not_sort_the_fleet(spark, data_root):
    for job in (scoring.scored_fleet, fleet.fleet_kpis, fleet.fleet_filter, scoring.reason_by_risk_class):
        assert "rangepartitioning" not in job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()


def test_reports_read_a_stored_fleet(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.001"
    stored = scoring.session_scoring_run(spark, data_dir, workdir)
    for job in (fleet.fleet_kpis, fleet.score_histogram, fleet.view_worst_sessions, fleet.filter_facets):
        given = job(spark, data_dir, stored)
        assert "telemetry_samples" not in given._jdf.queryExecution().toString()
        assert sorted(given.collect(), key=str) == sorted(job(spark, data_dir).collect(), key=str)
