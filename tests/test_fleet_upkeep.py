"""Loading a plain log folder, repairing a feed, refreshing the fleet and fitting weights."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortie.operators import episodes, weight_fit
from sortie.plans import feed, loading, refresh, scoring
from sortie.sources import keyed, tables, versioned

SAMPLE = "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, cpu_load_pct DOUBLE, link_q DOUBLE, event STRING, fail_reason STRING"
HEADER = "session_id,t_s,voltage_v,current_a,temp_c,cpu_load_pct,link_q,event,fail_reason\n"


def sample(session, t, volt=15.0, temp=40.0, link=0.9, event="OK", reason=""):
    return (session, t, volt, 1.0, temp, 10.0, link, event, reason)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


def test_log_folder(spark, workdir):
    # made-up session logs
    folder, out = f"{workdir}/any name", f"{workdir}/tables"
    write(folder, "notes.csv", "x\n")
    with pytest.raises(loading.NoSessionFiles):
        loading.load_log_folder(spark, folder, out)
    write(folder, "S1.csv", HEADER + "S1,0,1,1,1,1,1,OK,\nS1,4,1,1,1,1,1,FAIL,overheat\n")
    write(folder, "manifest.json", '{"generated_at": "now", "sessions": []}')
    rows = [tuple(r) for r in loading.load_log_folder(spark, folder, out).collect()]
    assert rows == [("S1", 5, 1, "overheat", 4, "now")]
    assert tuple(versioned.read_current(spark, out, "load_counts").first()) == (2, 1)
    write(folder, "S2.csv", HEADER + "S1,4,1,1,1,1,1,OK,\n")
    assert loading.load_log_folder(spark, folder, out).count() == 0
    assert versioned.read_current(spark, out, "telemetry").count() == 2


def test_log_folder_is_loaded_by_many_tasks(spark, workdir):
    # made-up session logs
    for i in range(20):
        write(f"{workdir}/logs", f"S{i}.csv", HEADER + f"S{i},0,1,1,1,1,1,OK,\n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert loading.load_log_folder(spark, f"{workdir}/logs", f"{workdir}/tables").count() == 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = versioned.read_current(spark, f"{workdir}/tables", "telemetry")
    assert stored.select(F.input_file_name()).distinct().count() > 1


def test_repair_keeps_every_row_in_one_table(spark, workdir):
    rows = [sample("a", 0), sample("a", 0), sample("a", 1), sample("a", 1, temp=90.0), sample("a", 1), sample("a ", 1), sample("b", 0, reason=None), sample("b", 0)]
    listed = spark.createDataFrame([], "batch_id BIGINT, generated_at STRING, sessions ARRAY<STRUCT<session_id: STRING, duration_s: BIGINT, file: STRING>>")
    for _ in range(2):
        loaded = feed.repair_tables(spark, spark.createDataFrame(rows, SAMPLE), listed, workdir)
        assert sorted((r["session_id"], r["t_s"]) for r in loaded.collect()) == [("a", 0), ("a ", 1), ("b", 0)]
        assert sorted(r["temp_c"] for r in versioned.read_current(spark, workdir, "quarantine").collect()) == [40.0, 90.0]
        assert tuple(versioned.read_current(spark, workdir, "load_counts").first()) == (8, 3, 2, 3)
        assert versioned.read_current(spark, workdir, "sessions").count() == 3


def test_repair_shuffles_the_feed_once(spark):
    rows = feed.distinct_rows(spark.createDataFrame([sample("a", 0), sample("a", 0), sample("a", 1), sample("a", 1, temp=90.0), sample(None, 1), sample(None, 1, temp=90.0)], SAMPLE))
    assert sorted((r["session_id"] or "", r["t_s"], r["copies"], r["versions"]) for r in rows.collect()) == [("", 1, 1, 1)] * 2 + [("a", 0, 2, 1)] + [("a", 1, 1, 2)] * 2
    plan = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_episodes_do_not_depend_on_block_size(spark):
    hot = [*range(3, 12), 14, *range(19, 25)]
    rows = spark.createDataFrame([sample("a", t, temp=86.0 + t if t in hot else float("nan")) for t in range(30)], SAMPLE)
    for block in (1, 4, 5, 3600):
        got = episodes.degradation_episodes(rows, block_s=block).collect()
        assert sorted((r["start_t_s"], r["end_t_s"], r["seconds"], r["worst_value"]) for r in got) == [(3, 11, 9, 97.0), (14, 14, 1, 100.0), (19, 24, 6, 110.0)]


def test_refresh_reclasses_the_whole_fleet(spark, workdir):
    old = spark.createDataFrame([sample(f"s{i}", 0, event="WARN" if i < 2 else "OK") for i in range(5)], SAMPLE)
    before = refresh.merge_sessions(spark, workdir, old)
    new = spark.createDataFrame([sample("s4", 0, event="FAIL", reason="overheat"), sample("n", 0)], SAMPLE)
    stamps = spark.createDataFrame([("s4", "later")], "session_id STRING, generated_at STRING")
    now = refresh.merge_sessions(spark, workdir, new, stamps)
    got = {r["session_id"]: r for r in refresh.class_changes(before, now).collect()}
    assert {k: r["change"] for k, r in got.items()} == {"s0": "better", "s1": "same", "s2": "better", "s3": "same", "s4": "worse", "n": "new"}
    assert (got["s4"]["risk_class"], got["s4"]["reliability_score"], got["n"]["previous_score"]) == ("HIGH", 40.0, None)
    assert keyed.KeyedTable(spark, f"{workdir}/telemetry", refresh.TELEMETRY_DDL).read().count() == 6
    assert keyed.KeyedTable(spark, f"{workdir}/sessions", refresh.SESSIONS_DDL).read().count() == 6
    again = refresh.merge_sessions(spark, workdir, new, stamps)
    assert {r["change"] for r in refresh.class_changes(now, again).collect()} == {"same"}


def test_fitted_weights_have_the_least_loss(spark, data_root):
    features = weight_fit.early_features(tables.telemetry_samples(spark, f"{data_root}/sf0.001"))
    rows = weight_fit.fit_penalty_weights(features).collect()
    data = np.array([list(r)[1:] for r in features.collect()], float)
    y, x = data[:, 0], np.c_[np.ones(len(data)), data[:, 1:]]
    loss = lambda w: np.mean(np.logaddexp(0, (1 - 2 * y) * (x @ w))) + 0.001 * (w[1:] ** 2).sum()
    best = np.array([r["weight"] for r in rows])
    assert rows[0]["loss"] == pytest.approx(loss(best), abs=1e-9)
    chance = np.random.default_rng(1)
    assert all(loss(best + chance.normal(0, s, 5)) > rows[0]["loss"] - 1e-6 for s in (1e-3, 1e-2, 0.1, 1) for _ in range(200))
    one_sided = weight_fit.fit_penalty_weights(features.where("had_fail = 0")).collect()
    assert len(one_sided) == 5 and all(r["weight"] is None and r["loss"] is None for r in one_sided)


def test_single_session_filter_reaches_the_scan(spark, data_root):
    from sortie.plans import drilldown

    plan = drilldown.session_drilldown(spark, f"{data_root}/sf0.001", "S000000001")._jdf.queryExecution().toString()
    assert "EqualTo(session_id,S000000001)" in plan
