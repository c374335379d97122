"""Uploads classed against a stored fleet, and causes given to unexplained failures."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sortie.operators import cause_fit
from sortie.operators.sessions import FEATURE_COLUMNS
from sortie.operators.standing import FleetStanding
from sortie.plans import loading, scoring, streams
from sortie.streaming import triage
from tests.conftest import rows_of

FLEET = "session_id STRING, reliability_score DOUBLE, risk_threshold_high DOUBLE, risk_threshold_medium DOUBLE"
LOG = "path STRING, batch_id BIGINT, uploaded_at TIMESTAMP, content STRING"


def plain_place(fleet: list, score: float) -> tuple:
    """Class and share by comparing with every session of the fleet."""
    if not fleet:
        return None, None
    at = round(score, 9)
    risk = "HIGH" if at <= round(fleet[0][2], 9) else "MEDIUM" if at <= round(fleet[0][3], 9) else "LOW"
    return risk, sum(round(r[1], 9) < at for r in fleet) / len(fleet)


def test_scores_stand_where_a_plain_count_puts_them(spark, workdir):
    chance = np.random.default_rng(3)
    scores = [0.0, 100.0, 100.0, 40.0, 40.0 + 1e-12, 40.000000001, *chance.uniform(0, 100, 200), *chance.choice([12.5, 99.9999, 70.0], 60)]
    fleet = [(f"s{i}", float(s), 40.0, 70.0) for i, s in enumerate(scores)]
    standing = FleetStanding.store(spark.createDataFrame(fleet, FLEET), f"{workdir}/some")
    asked = [0.0, 100.0, 40.0, 40.000000001, 70.0, 70.000000002, 12.5, 12.6, *map(float, chance.uniform(0, 100, 50)), 100.0]
    new = spark.createDataFrame([(str(i), s) for i, s in enumerate(asked)], "session_id STRING, reliability_score DOUBLE")
    got = {r["session_id"]: (r["risk_class"], r["worse_share"]) for r in standing.place(new).collect()}
    assert got == {str(i): plain_place(fleet, s) for i, s in enumerate(asked)}
    empty = FleetStanding.store(spark.createDataFrame([], FLEET), f"{workdir}/none")
    assert {(r["risk_class"], r["worse_share"]) for r in empty.place(new).collect()} == {(None, None)}


def test_triage_follows_late_files_and_restarts(spark, workdir):
    # made-up uploads: each is (batch, file, rows of session, second and label)
    standing = FleetStanding.store(spark.createDataFrame([("x", 50.0, 50.0, 90.0), ("y", 90.0, 50.0, 90.0)], FLEET), f"{workdir}/standing")
    table = triage.triage_table(spark, f"{workdir}/store")

    def upload(batch, name, rows):
        text = "session_id,t_s,event,fail_reason\n" + "".join(f"{s},{t},{e},\n" for s, t, e in rows)
        spark.createDataFrame([(f"up/b{batch}/{name}.csv", batch, None, text)], LOG).coalesce(1).write.mode("append").parquet(f"{workdir}/source")

    def arrive():
        triage.start_triage_stream(spark, f"{workdir}/source", f"{workdir}/store", f"{workdir}/ck", standing).awaitTermination()
        return {r["session_id"]: (r["reliability_score"], r["risk_class"], r["worse_share"]) for r in table.read().collect()}

    good, failed, warned = (100.0, "LOW", 1.0), (40.0, "HIGH", 0.0), (60.0, "MEDIUM", 0.5)
    upload(1, "S1", [("a", 0, "OK"), ("b", 0, "FAIL")])
    assert arrive() == {"a": good, "b": failed}
    upload(3, "S1", [("a", 0, "WARN"), ("c", 0, "OK")])
    assert arrive() == {"a": warned, "b": failed, "c": good}
    upload(2, "S1", [("a", 0, "FAIL"), ("b", 0, "OK")])  # an earlier batch that comes late
    assert arrive() == {"a": warned, "b": good, "c": good}
    before = table.folders()
    assert arrive() == {"a": warned, "b": good, "c": good} and table.folders() == before
    upload(3, "S2", [("a", 0, "OK")])  # repeats a key, so the whole batch is rejected
    assert arrive() == {"a": failed, "b": good}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triage_equals_a_batch_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    fleet = [tuple(r) for r in scoring.session_scoring_run(spark, data_dir).select("session_id", "reliability_score", "risk_threshold_high", "risk_threshold_medium").collect()]
    merged = scoring.scored_metrics(loading.telemetry_session_upsert(spark, data_dir)).select("session_id", "had_fail", "fail_reason", "reliability_score")
    expected = [(*r, *plain_place(fleet, r["reliability_score"])) for r in merged.collect()]
    assert rows_of(streams.upload_triage(spark, data_dir).collect()) == rows_of(expected)


def least_loss_shares(known: list, causes: list[str], asked: list) -> np.ndarray:
    """Softmax regression by plain Newton steps."""
    x = np.array([[1.0, *r[2:]] for r in known])
    y = np.array([[r[1] == c for c in causes] for r in known], float)
    k, n, w = len(causes), len(x), np.zeros((5, len(causes)))
    shrink = np.full((5, k), 2 * cause_fit.PENALTY)
    shrink[0] = 0
    shares = lambda x: (e := np.exp(x @ w - (x @ w).max(1, keepdims=True))) / e.sum(1, keepdims=True)
    for _ in range(60):
        p = shares(x)
        slope = x.T @ (p - y) / n + shrink * w
        curve = np.einsum("na,ab,ni,nj->aibj", p, np.eye(k), x, x) - np.einsum("na,nb,ni,nj->aibj", p, p, x, x)
        curve = curve.reshape(5 * k, 5 * k) / n + np.diag(shrink.T.ravel())
        w = w - np.linalg.lstsq(curve, slope.T.ravel(), rcond=None)[0].reshape(k, 5).T
    assert np.abs(slope).max() < 1e-9
    return shares(np.array([[1.0, *r[2:]] for r in asked]))


def test_causes_have_the_probabilities_of_the_least_loss(spark, data_root):
    metrics = scoring.session_metrics(spark, f"{data_root}/odd").where("had_fail = 1").select("session_id", "fail_reason", *FEATURE_COLUMNS)
    rows = metrics.collect()
    causes = sorted({r[1] for r in rows} & set(cause_fit.CAUSES))
    asked = [r for r in rows if r[1] not in causes]
    expected = least_loss_shares([r for r in rows if r[1] in causes], causes, asked)
    got = {(r["session_id"], r["cause"]): r["probability"] for r in scoring.likely_failure_causes(spark, f"{data_root}/odd").collect()}
    assert len(got) == len(asked) * len(causes) > 0
    assert all(math.isclose(got[r[0], c], expected[i, j], rel_tol=1e-3) for i, r in enumerate(asked) for j, c in enumerate(causes))


def test_causes_with_one_or_no_known_reason(spark):
    ddl = "session_id STRING, had_fail INT, fail_reason STRING, " + ", ".join(f"{c} DOUBLE" for c in FEATURE_COLUMNS)
    row = lambda name, reason, failed=1: (name, failed, reason, 0.1, 0.2, 0.0, 0.0)
    find = lambda *rows: sorted(map(tuple, cause_fit.likely_causes(spark.createDataFrame(rows, ddl)).collect()))
    assert find(row("a", "overheat"), row("b", "Overheat"), row("c", None), row("d", "", 0)) == [("b", "overheat", 1.0), ("c", "overheat", 1.0)]
    assert find(row("a", "unknown"), row("b", "")) == [] == find()
