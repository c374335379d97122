"""The exported CSV files hold exactly the rows the jobs report, in order."""

from __future__ import annotations

import csv
import glob
import os
from collections import defaultdict

from sortie.plans import drilldown, loading

WINDOW_HEADER = ["t_s", "event", "voltage_v", "temp_c", "link_q", "cpu_load_pct", "current_a", "fail_reason"]
LOG_HEADER = ["session_id", "t_s", "voltage_v", "current_a", "temp_c", "cpu_load_pct", "link_q", "event", "fail_reason"]


def _read_window(folder: str) -> list[list[str]]:
    """Data lines of an export that begins with one header, over all its part files."""
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    assert parts, folder
    lines = list(csv.reader(line for path in parts for line in open(path, newline="", encoding="utf-8")))
    assert lines[0] == WINDOW_HEADER
    return lines[1:]


def _read_folder(folder: str, header: list[str]) -> list[list[str]]:
    """Data lines of every part file in part order, checking each file's header."""
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        assert lines[0] == header
        rows.extend(lines[1:])
    return rows


def test_window_export_files_match_important_rows(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    report = drilldown.window_export(spark, data_dir, workdir).collect()
    expected = defaultdict(list)
    for r in drilldown.important_rows(spark, data_dir).collect():
        # the CSV reader gives "" for both NULL and empty text
        expected[r["request_id"]].append((r["t_s"], r["event"] or "", r["fail_reason"] or ""))
    assert report
    for r in report:
        rows = _read_window(f"{workdir}/request_id={r['request_id']}/file_name={r['file_name']}".replace(":", "%3A"))
        got = [(int(x[0]), x[1], x[7]) for x in rows]
        assert len(rows) == r["rows"] == len(expected[r["request_id"]])
        assert [g[0] for g in got] == sorted(e[0] for e in expected[r["request_id"]])
        assert sorted(got) == sorted(expected[r["request_id"]])


def test_window_export_stores_only_the_requests_besides_its_files(spark, workdir, monkeypatch):
    samples = "'S1' AS session_id, id AS t_s, 15D AS voltage_v, 5D AS current_a, 40D AS temp_c, 30D AS cpu_load_pct, 0.9D AS link_q, 'FAIL' AS event, '' AS fail_reason"
    spark.range(30).selectExpr(*samples.split(", ")).write.parquet(f"{workdir}/telemetry_samples.parquet")
    request = "id AS request_id, 'S1' AS session_id, timestamp'2024-01-01' AS requested_at, 60L AS focus_span_s, false AS auto_focus, 10L AS window_lo, 19L AS window_hi, true AS only_important"
    spark.range(2).selectExpr(*request.split(", ")).write.parquet(f"{workdir}/drilldown_requests.parquet")
    stored = []
    keep = drilldown.reliable_checkpoint
    monkeypatch.setattr(drilldown, "reliable_checkpoint", lambda df: stored.append(df.columns) or keep(df))
    report = drilldown.window_export(spark, workdir, f"{workdir}/out").collect()
    assert sorted((r["request_id"], r["rows"]) for r in report) == [(0, 10), (1, 10)]
    assert len(stored) == 1 and "window_lo" in stored[0]


def test_session_log_export_files_hold_each_session(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    manifest = loading.session_log_export(spark, data_dir, workdir).collect()
    samples = defaultdict(list)
    for r in spark.read.parquet(f"{data_dir}/telemetry_samples.parquet").select("session_id", "t_s").collect():
        samples[r["session_id"]].append(r["t_s"])
    assert sorted(m["session_id"] for m in manifest) == sorted(samples)
    assert len({m["file"] for m in manifest}) == len(manifest)
    for m in manifest:
        rows = _read_folder(m["file"], LOG_HEADER)
        assert {x[0] for x in rows} == {m["session_id"]}
        t_s = [int(x[1]) for x in rows]
        assert len(rows) == m["rows"]
        assert t_s == sorted(samples[m["session_id"]])
        assert m["duration_s"] == max(t_s) + 1


def test_session_logs_keep_awkward_ids_apart(spark, workdir):
    # made-up ids that need escaping in a folder name, or differ only in case or blanks
    ids = ["S1", "s1", " S1", "S1 ", "a/b", "x:y", "p=q", "100%", "", "~53", "S-1.b_2"]
    schema = (
        "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, cpu_load_pct DOUBLE, "
        "link_q DOUBLE, event STRING, fail_reason STRING"
    )
    rows = [(sid, t, 15.0, 5.0, 40.0, 30.0, 0.9, "OK", "") for i, sid in enumerate(ids) for t in range(i + 1)]
    manifest = loading.write_session_logs(spark.createDataFrame(rows, schema), workdir).collect()
    assert sorted(m["session_id"] for m in manifest) == sorted(ids)
    assert len({m["file"] for m in manifest}) == len(ids)
    for m in manifest:
        written = _read_folder(m["file"], LOG_HEADER)
        assert [x[0] for x in written] == [m["session_id"]] * m["rows"]
        assert [int(x[1]) for x in written] == list(range(m["rows"]))


def test_session_logs_are_single_files_and_replace_earlier_ones(spark, workdir):
    sample = ", ".join(["15D AS voltage_v", "5D AS current_a", "40D AS temp_c", "30D AS cpu_load_pct", "0.9D AS link_q", "'OK' AS event", "'' AS fail_reason"])
    samples = spark.range(60).selectExpr("concat('S', id % 20) AS session_id", "id AS t_s", *sample.split(", ")).coalesce(1)
    loading.write_session_logs(samples, workdir)
    manifest = loading.write_session_logs(samples.where("session_id < 'S15'"), workdir).collect()
    assert sorted(glob.glob(f"{workdir}/logs/session=*")) == sorted(m["file"] for m in manifest)
    for m in manifest:
        # No checksum or other side file, each of which would take as long to make as the log.
        assert all(name.startswith("part-") for name in os.listdir(m["file"]))
        assert len(_read_folder(m["file"], LOG_HEADER)) == m["rows"] == 3
