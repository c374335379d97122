"""Merges into stored tables: right rows, untouched files, and nothing written without a change."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sortie.operators import session_facts, sessions
from sortie.plans import drilldown, loading
from sortie.sources import keyed, tables
from tests.conftest import rows_of

DDL = "session_id STRING, t_s BIGINT, v DOUBLE"


def files(root: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(f"{root}/data") for f in names if f.endswith(".parquet")}


def test_replacing_rewrites_only_touched_buckets(spark, workdir):
    table = keyed.KeyedTable(spark, workdir, DDL, buckets=8)
    assert table.read().count() == 0
    expected = {f"s{k}": [(f"s{k}", t, None if t else float("nan")) for t in range(k % 3 + 1)] for k in range(40)} | {None: [(None, 0, 1.0)], "": [("", 0, None)]}
    rows = lambda sessions: spark.createDataFrame([r for s in sessions for r in expected[s]], DDL)
    table.replace(rows(expected))
    before, first = files(workdir), table.folders()
    assert table.replace(rows(["s1", "s2", None])) == [] and table.folders() == first  # the same rows again
    expected |= {"s1": [("s1", 0, 5.0)], None: [(None, 7, None)], "new": [("new", 1, 1.0)]}
    gone = spark.createDataFrame([("s3",), ("never there",)], "session_id STRING")
    touched = table.replace(rows(["s1", "s2", None, "new"]), gone)
    del expected["s3"]
    assert 0 < len(touched) <= 4 and before <= files(workdir)
    version, folders = table.folders()
    assert version == 2 and all(folders[b] == f for b, f in first[1].items() if b not in touched)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, rows(expected).collect()))
    table.replace(rows([]), table.read().select("session_id").distinct())
    assert table.read().count() == 0 and table.folders()[0] == 3
    table.replace(rows(["s1"]))
    assert table.read().count() == 1


def test_store_holds_one_row_per_key_and_reruns_write_nothing(spark, data_root, workdir):
    data_dir = f"{data_root}/sf0.01"
    merged = loading.telemetry_session_upsert(spark, data_dir, workdir)
    telemetry, sessions = loading.stored_telemetry(spark, workdir), loading.stored_sessions(spark, workdir)
    n = merged.count()
    assert spark.read.parquet(f"{workdir}/telemetry/data/*").count() == n == merged.select("session_id", "t_s").distinct().count()
    assert sessions.read().count() == merged.select("session_id").distinct().count()
    before = files(f"{workdir}/telemetry") | files(f"{workdir}/sessions")
    assert loading.telemetry_session_upsert(spark, data_dir, workdir).count() == n
    assert files(f"{workdir}/telemetry") | files(f"{workdir}/sessions") == before


def test_an_older_batch_does_not_replace_a_newer_one(spark, workdir):
    # made-up uploads of one session
    line = "session_id,t_s,event\nS1,{},OK\n"
    upload = lambda batch, t: loading.raw_logs.classify_files(
        spark.createDataFrame([(batch, f"up/b{batch}/S1.csv", line.format(t))], "batch_id BIGINT, path STRING, content STRING"))
    for batch, t, stored in ((5, 50, 50), (3, 30, 50), (6, 60, 60), (6, 61, 61)):
        assert [r["t_s"] for r in loading.merge_batches(spark, workdir, upload(batch, t)).collect()] == [stored]


def test_added_samples_give_the_metrics_of_a_full_scan(spark, data_root, workdir):
    telemetry = tables.telemetry_samples(spark, f"{data_root}/odd")
    part = F.pmod(F.xxhash64("session_id", "t_s", "temp_c"), F.lit(3))
    store = session_facts.FactsStore(spark, workdir)
    for batch in (0, 1, 1, 2):  # the second batch comes twice
        store.add(telemetry.where(part == batch), batch)
    full = sessions.session_metrics(telemetry)
    assert rows_of(store.metrics().collect()) == rows_of(full.collect())


def test_opening_a_stored_session_reads_its_bucket_only(spark, data_root, workdir):
    merged = loading.telemetry_session_upsert(spark, f"{data_root}/sf0.01", workdir)
    table = loading.stored_telemetry(spark, workdir)
    name = merged.agg(F.max("session_id")).first()[0]
    scan = table.read_one(name)
    assert len({os.path.dirname(f) for f in scan.inputFiles()}) == 1
    assert f"EqualNullSafe(session_id,{name})" in scan._jdf.queryExecution().toString()
    got = drilldown.stored_session(spark, workdir, name)
    assert [r["t_s"] for r in got.collect()] == sorted(r["t_s"] for r in merged.where(F.col("session_id") == name).collect())
    assert drilldown.stored_session(spark, workdir, "never there").count() == 0
    for path in table.read().inputFiles():
        ids = [r[0] for r in spark.read.parquet(path).select("session_id").collect()]
        assert ids == sorted(ids)
