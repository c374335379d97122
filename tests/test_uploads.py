"""Raw upload batches: parsing by header name, batch rules and loading.

All files here are made up for the test, including their defects.
"""

from __future__ import annotations

import csv
import io

import pytest

from sortie.operators import batches
from sortie.plans import loading
from sortie.sources import raw_logs

CANON = "session_id,t_s,voltage_v,current_a,temp_c,cpu_load_pct,link_q,event,fail_reason"
FILES = [
    # batch 1: clean, CRLF, reordered columns, an extra column, no reason column, junk cells, quotes
    (1, "up/b1/S1.csv", CANON + "\r\nS1,0,16.8,18,30,55,0.9,OK,\r\nS1,1.0,bad,18,NaN,55,-,FAIL,\"overheat\"\r\n"),
    (1, "up/b1/S2.csv", "t_s,session_id,event,fail_reason,voltage_v,current_a,temp_c,cpu_load_pct,link_q\n"
                        "0,S2, OK,,13.0,18,90,55,0.4\n3.7,S2,,,n/a,NA,,nan,0.5\n"),
    (1, "up/b1/S3.csv", "session_id,t_s,voltage_v,current_a,temp_c,cpu_load_pct,link_q,gps_sats,event\n"
                        "S3,0,16,18,30,55,0.9,7,WARN_LINK\n"),
    (1, "up/b1/manifest.json", '{"generated_at": "2026-01-01T00:00:00", "sessions": [{"session_id": "S1"}]}'),
    (1, "up/b1/backup/S9.csv", CANON + "\n,0,1,1,1,1,1,OK,\n"),
    (1, "up/b1/notes.txt", "not a log"),
    (1, "up/b1/s4.csv", CANON + "\n,0,1,1,1,1,1,OK,\n"),
    # batch 2: blank id
    (2, "up/b2/S5.csv", CANON + "\nS5,0,1,1,1,1,1,OK,\n,1,1,1,1,1,1,OK,\n"),
    # batch 3: junk time
    (3, "up/b3/S6.csv", CANON + "\nS6,x,1,1,1,1,1,OK,\n"),
    # batch 4: repeated key after truncation (1 and 1.5)
    (4, "up/b4/S7.csv", CANON + "\nS7,1,1,1,1,1,1,OK,\nS7,1.5,1,1,1,1,1,OK,\n"),
    # batch 5: no session file
    (5, "up/b5/manifest.json", '{"sessions": []}'),
    # batch 6: re-upload of S1 in full
    (6, "up/b6/S1.csv", CANON + "\nS1,0,16.8,18,30,55,0.9,OK,\nS1,1,16.8,18,30,55,0.9,OK,\nS1,2,16.8,18,30,55,0.9,OK,\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    df = spark.createDataFrame(FILES, "batch_id BIGINT, path STRING, content STRING")
    return raw_logs.classify_files(df, folder_prefix="b")


def test_statuses(files):
    lines = loading.session_lines(files)
    got = {r["batch_id"]: (r["status"], r["telemetry_rows"], r["sessions"], r["generated_at"])
           for r in batches.batch_status(files, lines).collect()}
    assert got == {
        1: ("loaded", 5, 3, "2026-01-01T00:00:00"),
        2: ("blank_id", 0, 0, ""),
        3: ("bad_time", 0, 0, ""),
        4: ("duplicate_key", 0, 0, ""),
        5: ("no_files", 0, 0, ""),
        6: ("loaded", 3, 1, ""),
    }


def test_rows_parsed_by_header_name(files):
    lines = loading.session_lines(files)
    rows = {(r["session_id"], r["t_s"]): r for r in batches.loaded_telemetry(lines, batches.batch_status(files, lines)).collect()
            if r["batch_id"] == 1}
    s1 = rows[("S1", 1)]
    assert (s1["voltage_v"], s1["temp_c"], s1["link_q"], s1["event"], s1["fail_reason"]) == (None, None, None, "FAIL", "overheat")
    s2 = rows[("S2", 0)]
    assert (s2["voltage_v"], s2["temp_c"], s2["link_q"], s2["event"]) == (13.0, 90.0, 0.4, " OK")
    s2b = rows[("S2", 3)]
    assert (s2b["voltage_v"], s2b["current_a"], s2b["cpu_load_pct"], s2b["event"]) == (None, None, None, None)
    s3 = rows[("S3", 0)]
    assert (s3["event"], s3["fail_reason"], s3["link_q"]) == ("WARN_LINK", "", 0.9)


def test_rows_match_pythons_csv_reader(files):
    lines = loading.session_lines(files)
    got = sorted((r["path"], r["line_no"], r["raw_session_id"] or "", r["raw_t_s"] or "") for r in lines.collect())
    expected = []
    for _, path, content in FILES:
        name = path.rsplit("/", 1)[1]
        if path.count("/") != 2 or not (name.startswith("S") and name.endswith(".csv")):
            continue
        reader = list(csv.reader(io.StringIO(content.replace("\r\n", "\n"))))
        header = reader[0]
        for no, fields in enumerate(reader[1:], start=2):
            if not fields:
                continue
            rec = dict(zip(header, fields))
            expected.append((path, no, rec.get("session_id", ""), rec.get("t_s", "")))
    assert got == sorted(expected)


def test_parse_errors(files):
    lines = loading.session_lines(files)
    got = sorted(tuple(r) for r in batches.parse_errors(lines).collect())
    assert got == [("up/b2/S5.csv", 3, "blank_id", ""), ("up/b3/S6.csv", 2, "bad_time", "x")]


def test_latest_upload_wins_and_rejected_batch_keeps_output(spark, files, workdir):
    status = loading.load_batches(files, workdir)
    assert status.count() == 6
    merged = batches.latest_per_session(spark.read.parquet(f"{workdir}/telemetry"))
    s1 = sorted((r["t_s"], r["batch_id"]) for r in merged.where("session_id = 'S1'").collect())
    assert s1 == [(0, 6), (1, 6), (2, 6)]
    before = spark.read.parquet(f"{workdir}/telemetry").count()
    loading.load_batches(files, workdir)
    assert spark.read.parquet(f"{workdir}/telemetry").count() == before


def test_no_session_files_is_an_error(spark, tmp_path):
    empty = spark.createDataFrame([(1, "up/b1/notes.txt", "x")], "batch_id BIGINT, path STRING, content STRING")
    (tmp_path / "log_files.parquet").mkdir()
    empty.write.mode("overwrite").parquet(str(tmp_path / "log_files.parquet"))
    with pytest.raises(loading.NoSessionFiles):
        loading.csv_ingest(spark, str(tmp_path))


def _lines(spark, files):
    df = raw_logs.classify_files(spark.createDataFrame(files, "batch_id BIGINT, path STRING, content STRING"))
    return loading.session_lines(df), df


def test_wide_header_doubled_quotes_and_huge_time(spark):
    # made-up uploads: 40 leading columns, text with doubled quotes, a time beyond any integer
    extra = ",".join(f"x{i}" for i in range(40))
    files = [
        (1, "up/b1/S1.csv", f"{extra},session_id,t_s,event,fail_reason\n{',' * 40}S1,0,OK,\"say \"\"hi\"\", ok\"\n"),
        (2, "up/b2/S2.csv", "session_id,t_s,event\nS2,12345678901234567890,OK\n"),
    ]
    lines, df = _lines(spark, files)
    status = {r["batch_id"]: r["status"] for r in loading.statuses(df, lines).collect()}
    assert status == {1: "loaded", 2: "bad_time"}
    row = lines.where("batch_id = 1").first()
    assert (row["session_id"], row["t_s"], row["fail_reason"]) == ("S1", 0, 'say "hi", ok')


def test_loads_without_rows(spark, workdir):
    # made-up uploads: every batch rejected; then a batch loaded and reloaded with a header alone
    bad = _lines(spark, [(3, "up/b3/S6.csv", CANON + "\nS6,x,1,1,1,1,1,OK,\n")])[1]
    assert loading.merge_batches(spark, f"{workdir}/a", bad).count() == 0
    full = _lines(spark, [(1, "up/b1/S1.csv", CANON + "\nS1,0,1,1,1,1,1,OK,\n")])[1]
    bare = _lines(spark, [(1, "up/b1/S1.csv", CANON + "\n")])[1]
    assert loading.merge_batches(spark, f"{workdir}/b", full).count() == 1
    assert loading.merge_batches(spark, f"{workdir}/b", bare).count() == 0


def test_plain_folder_of_logs(spark, workdir):
    import os

    os.makedirs(f"{workdir}/raw")
    for name in ("S1.csv", "S2.csv"):
        with open(f"{workdir}/raw/{name}", "w", encoding="utf-8") as f:
            f.write(f"{CANON}\n{name[:2]},0,1,1,1,1,1,OK,\n{name[:2]},1,1,1,1,1,1,OK,\n")
    files = raw_logs.classify_files(raw_logs.read_log_folder(spark, f"{workdir}/raw/S*.csv", 1), folder_prefix=None)
    assert files.count() == 2
    assert loading.session_lines(files).count() == 4
