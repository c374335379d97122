"""Drill-down jobs: session windows, request windows and the samples inside them.

Requests are resolved to windows once and stored as a reliable checkpoint
(they are small next to the sample feed); the windows are then cut out of
the feed once for all requests that share one, and the finished rows handed
out to each request: :func:`sortie.operators.drilldown.shared_samples`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import CSV_WRITE_OPTIONS, IMPORTANT_COLUMNS, TELEMETRY_COLUMNS
from sortie.operators import drilldown as DD
from sortie.operators import fleet as FL
from sortie.operators import sessions
from sortie.plans import fleet as fleet_plans
from sortie.plans import loading, scoring
from sortie.runtime import output_dir, reliable_checkpoint
from sortie.sources import tables

WINDOW_COLUMNS = ("request_id", "session_id", "t_min", "t_max", "fail_t", "window_lo", "window_hi")


def session_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last second and first failure second of every session."""
    return sessions.session_time_bounds(tables.telemetry_samples(spark, data_dir))


def focus_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default focus window of every session (a minute either side of the first failure)."""
    return DD.focus_windows(sessions.session_time_bounds(tables.telemetry_samples(spark, data_dir)))


def served_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sample feed and the stored windows of every served request."""
    telemetry = tables.telemetry_samples(spark, data_dir)
    bounds = sessions.session_time_bounds(telemetry)
    served = DD.request_windows(tables.drilldown_requests(spark, data_dir), bounds)
    served = served.withColumn("fail_marker_t_s", DD.failure_marker(served))
    return telemetry, reliable_checkpoint(served)


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served request with its resolved window."""
    return served_requests(spark, data_dir)[1].select(*WINDOW_COLUMNS)


def request_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of the requests' windows, each with a list of requests, ``only_important`` and the failure marker."""
    return DD.shared_samples(*served_requests(spark, data_dir), ("only_important", "fail_marker_t_s"))


def window_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of each served request's session inside its window."""
    return DD.for_each_request(request_slices(spark, data_dir).select("request_id", *TELEMETRY_COLUMNS))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window sample with its OK / WARN / FAIL bucket."""
    return DD.for_each_request(DD.event_timeline(request_slices(spark, data_dir)))


def threshold_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of each window with thresholds and the failure-start marker."""
    return DD.for_each_request(DD.threshold_overlay(request_slices(spark, data_dir)))


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per raw label in each request's window, before hiding OK rows."""
    return DD.window_event_counts(*served_requests(spark, data_dir))


def important_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviewer's table for each request, hiding OK rows unless asked not to."""
    return DD.for_each_request(DD.important_rows(request_slices(spark, data_dir), F.col("only_important")))


def window_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export each served request's important rows as its own CSV file.

    Files go to ``<out>/request_id=<id>/file_name=<name>/`` (so requests
    whose names coincide never overwrite each other), a header line and then
    the eight reviewer columns in ``t_s`` order; a request without rows has
    the header alone. Rows are
    range-partitioned on ``(request_id, t_s)``: a request with a very long
    window is written by several tasks as consecutive part files of its
    folder instead of by one task. The rows may be far more than the feed's,
    so they are cut out again for the counts, not stored. Returns the file
    name of each request and its row count.
    """
    out = out_dir or output_dir(spark, "window_export")
    telemetry, served = served_requests(spark, data_dir)
    rows = DD.important_rows(DD.shared_samples(telemetry, served, ("only_important",)), F.col("only_important"))
    columns = [c for c in rows.columns if c != "request_id"]
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in CSV_WRITE_OPTIONS.items()}
    name = F.format_string("%s_telemetry_window_%d_%d.csv", "session_id", "window_lo", "window_hi")
    named = served.select("request_id", name.alias("file_name"))
    written = rows.select("request_id", "t_s", F.to_csv(F.struct(*columns), options).alias("line"))
    lines = DD.for_each_request(written).join(named, "request_id")
    # The header is a line without a time, which sorts first, so that a request without rows has one too.
    header = named.select("request_id", F.lit(None).cast("bigint").alias("t_s"), F.lit(",".join(columns)).alias("line"), "file_name")
    (
        lines.unionByName(header)
        .repartitionByRange("request_id", "t_s")
        # The order that a partitioned write asks for, or it would sort again and lose the times' order.
        .sortWithinPartitions("request_id", "file_name", "t_s")
        .select("request_id", "file_name", "line")
        .write.mode("overwrite")
        .partitionBy("request_id", "file_name")
        .text(out)
    )
    counts = DD.for_each_request(rows).groupBy("request_id").agg(F.count(F.lit(1)).alias("_rows"))
    return named.join(counts, "request_id", "left").select(
        "request_id", "file_name", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows")
    )


def session_drilldown(spark: SparkSession, data_dir: str, session_id: str = "S000000000") -> DataFrame:
    """One session's whole sample series in ``t_s`` order, with display buckets and its focus window."""
    return DD.open_session(tables.telemetry_samples(spark, data_dir), session_id)


def stored_session(spark: SparkSession, store: str, session_id: str) -> DataFrame:
    """:func:`session_drilldown` over the merged uploads under ``store``; only files that may hold the session are read."""
    samples = loading.stored_telemetry(spark, store).read_one(session_id).select(*TELEMETRY_COLUMNS)
    return DD.open_session(samples, session_id)


def session_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, score, failure facts and features of each served request's session."""
    # The join to the fleet decides which requests can be served.
    served = tables.drilldown_requests(spark, data_dir).select("request_id", "session_id")
    fleet = scoring.scored_fleet(spark, data_dir, with_stamps=False)
    return served.join(fleet, "session_id", "inner").select(
        "request_id",
        "session_id",
        "risk_class",
        "reliability_score",
        "had_fail",
        "fail_reason",
        "time_to_first_fail_s",
        "warning_density",
        "battery_sag_pct",
        "link_drop_pct",
        "overheat_pct",
    )


def session_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample of each requested session, in ``t_s`` order per request."""
    telemetry, served = served_requests(spark, data_dir)
    return DD.session_series(telemetry, served)


def worst_session_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-OK samples in the focus window of each view's worst session."""
    return default_drilldown(spark, data_dir, fleet_plans.kept_sessions(spark, data_dir))


def default_drilldown(spark: SparkSession, data_dir: str, kept: DataFrame) -> DataFrame:
    """What the dashboard opens by default for each view: its worst session's important samples."""
    telemetry = tables.telemetry_samples(spark, data_dir)
    worst = FL.view_worst_sessions(kept, 1).select("view_id", "session_id")
    bounds = sessions.session_time_bounds(telemetry)
    windows = DD.focus_windows(bounds).join(worst, "session_id", "inner")
    windows = reliable_checkpoint(
        windows.select("view_id", "session_id", F.col("focus_lo").alias("window_lo"), F.col("focus_hi").alias("window_hi"))
    )
    sliced = DD.slice_windows(DD.non_ok_rows(telemetry), windows, ("view_id",), materialized=True)
    return sliced.select("view_id", "session_id", *IMPORTANT_COLUMNS)


def failure_context_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-OK samples within a minute of every session's first failure."""
    telemetry = tables.telemetry_samples(spark, data_dir)
    return DD.failure_context(telemetry, sessions.session_time_bounds(telemetry))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

SESSION_DRILLDOWN_SQL = """WITH s AS (SELECT * FROM telemetry_samples WHERE session_id = 'S000000000'),
b AS (SELECT min(t_s) AS lo, max(t_s) AS hi, min(t_s) FILTER (event = 'FAIL') AS fail FROM s)
SELECT s.*, CASE WHEN event = 'FAIL' THEN 'FAIL' WHEN starts_with(event, 'WARN') THEN 'WARN' ELSE 'OK' END AS bucket,
  CASE WHEN fail IS NULL THEN t_s >= hi - 120 ELSE t_s BETWEEN fail - 60 AND fail + 60 END AS in_focus
FROM s, b"""

BOUNDS_CTE = """
tbounds AS (
  SELECT session_id, min(t_s) AS t_min, max(t_s) AS t_max, min(CASE WHEN event = 'FAIL' THEN t_s END) AS fail_t
  FROM telemetry_samples GROUP BY session_id
)"""

WINDOWS_CTE = (
    BOUNDS_CTE
    + """,
rw AS (
  SELECT r.request_id, r.session_id, b.t_min, b.t_max, b.fail_t,
    least(greatest(coalesce(r.focus_span_s, 60), 10), 400) AS span,
    coalesce(r.auto_focus, false) AS auto, coalesce(r.only_important, true) AS only_important,
    r.window_lo AS wlo, r.window_hi AS whi
  FROM drilldown_requests r JOIN tbounds b ON r.session_id = b.session_id
),
windows AS (
  SELECT request_id, session_id, t_min, t_max, fail_t, only_important,
    (CASE WHEN auto THEN (CASE WHEN fail_t IS NOT NULL THEN greatest(t_min, fail_t - span)
                               ELSE greatest(t_min, t_max - 2 * span) END)
          ELSE greatest(t_min, least(t_max, coalesce(wlo, t_min))) END)::BIGINT AS window_lo,
    (CASE WHEN auto THEN (CASE WHEN fail_t IS NOT NULL THEN least(t_max, fail_t + span) ELSE t_max END)
          ELSE greatest(t_min, least(t_max, coalesce(whi, t_max))) END)::BIGINT AS window_hi
  FROM rw
),
slice AS (
  SELECT w.request_id, w.only_important, w.fail_t, w.window_lo, w.window_hi, t.*
  FROM windows w JOIN telemetry_samples t ON t.session_id = w.session_id AND t.t_s BETWEEN w.window_lo AND w.window_hi
)"""
)

SESSION_TIME_BOUNDS_SQL = "WITH " + BOUNDS_CTE + " SELECT * FROM tbounds"
FOCUS_WINDOWS_SQL = (
    "WITH "
    + BOUNDS_CTE
    + """ SELECT session_id, fail_t IS NOT NULL AS has_fail,
  (CASE WHEN fail_t IS NOT NULL THEN greatest(t_min, fail_t - 60) ELSE greatest(t_min, t_max - 120) END)::BIGINT
    AS focus_lo,
  (CASE WHEN fail_t IS NOT NULL THEN least(t_max, fail_t + 60) ELSE t_max END)::BIGINT AS focus_hi
FROM tbounds"""
)
REQUEST_WINDOWS_SQL = (
    "WITH " + WINDOWS_CTE + " SELECT request_id, session_id, t_min, t_max, fail_t, window_lo, window_hi FROM windows"
)
_TEL = ", ".join(TELEMETRY_COLUMNS)
WINDOW_SLICE_SQL = "WITH " + WINDOWS_CTE + f" SELECT request_id, {_TEL} FROM slice"
EVENT_TIMELINE_SQL = (
    "WITH "
    + WINDOWS_CTE
    + """ SELECT request_id, t_s, event, CASE WHEN event = 'FAIL' THEN 'FAIL'
  WHEN starts_with(event, 'WARN') THEN 'WARN' ELSE 'OK' END AS bucket FROM slice"""
)
THRESHOLD_OVERLAY_SQL = (
    "WITH "
    + WINDOWS_CTE
    + """, m AS (
  SELECT *, CASE WHEN window_lo <= fail_t AND fail_t <= window_hi THEN fail_t END::BIGINT AS fail_marker_t_s FROM slice
)
SELECT request_id, 'voltage_v' AS signal, t_s, CASE WHEN isnan(voltage_v) THEN NULL ELSE voltage_v END AS value,
  13.2::DOUBLE AS threshold, fail_marker_t_s FROM m
UNION ALL
SELECT request_id, 'temp_c', t_s, CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END, 85.0::DOUBLE, fail_marker_t_s FROM m
UNION ALL
SELECT request_id, 'link_q', t_s, CASE WHEN isnan(link_q) THEN NULL ELSE link_q END, 0.45::DOUBLE, fail_marker_t_s FROM m"""
)
WINDOW_EVENT_COUNTS_SQL = (
    "WITH " + WINDOWS_CTE + " SELECT request_id, event, count(*)::BIGINT AS samples FROM slice GROUP BY 1, 2"
)
_IMP = ", ".join(IMPORTANT_COLUMNS)
IMPORTANT_ROWS_SQL = (
    "WITH "
    + WINDOWS_CTE
    + f" SELECT request_id, {_IMP} FROM slice WHERE NOT (only_important AND coalesce(event = 'OK', false))"
)
WINDOW_EXPORT_SQL = (
    "WITH "
    + WINDOWS_CTE
    + """, imp AS (
  SELECT request_id, count(*) AS n FROM slice WHERE NOT (only_important AND coalesce(event = 'OK', false)) GROUP BY 1
)
SELECT w.request_id, w.session_id || '_telemetry_window_' || w.window_lo || '_' || w.window_hi || '.csv' AS file_name,
  coalesce(imp.n, 0)::BIGINT AS rows
FROM windows w LEFT JOIN imp USING (request_id)"""
)
SESSION_TELEMETRY_SQL = (
    "WITH "
    + BOUNDS_CTE
    + f""" SELECT r.request_id, {", ".join("t." + c for c in TELEMETRY_COLUMNS)}
FROM drilldown_requests r JOIN telemetry_samples t ON r.session_id = t.session_id"""
)
SESSION_CARD_SQL = (
    "WITH "
    + scoring.scored_fleet_sql()
    + """ SELECT r.request_id, f.session_id, f.risk_class, f.reliability_score, f.had_fail, f.fail_reason,
  f.time_to_first_fail_s, f.warning_density, f.battery_sag_pct, f.link_drop_pct, f.overheat_pct
FROM drilldown_requests r JOIN fleet f ON r.session_id = f.session_id"""
)
FAILURE_CONTEXT_WINDOWS_SQL = (
    "WITH "
    + BOUNDS_CTE
    + """ SELECT t.session_id, t.t_s, t.t_s - b.fail_t AS offset_s, t.event, t.voltage_v, t.current_a, t.temp_c,
  t.cpu_load_pct, t.link_q, t.fail_reason
FROM tbounds b JOIN telemetry_samples t ON t.session_id = b.session_id
WHERE b.fail_t IS NOT NULL AND t.t_s BETWEEN greatest(b.t_min, b.fail_t - 60) AND least(b.t_max, b.fail_t + 60)
  AND NOT coalesce(t.event = 'OK', false)"""
)
WORST_SESSION_DRILLDOWN_SQL = (
    "WITH "
    + fleet_plans.KEPT_CTE
    + ","
    + BOUNDS_CTE
    + f""", top AS (
  SELECT view_id, session_id FROM (
    SELECT view_id, session_id,
      row_number() OVER (PARTITION BY view_id ORDER BY round(reliability_score, 9), session_id) AS rn
    FROM kept) WHERE rn = 1
),
win AS (
  SELECT top.view_id, b.session_id,
    CASE WHEN fail_t IS NOT NULL THEN greatest(t_min, fail_t - 60) ELSE greatest(t_min, t_max - 120) END AS lo,
    CASE WHEN fail_t IS NOT NULL THEN least(t_max, fail_t + 60) ELSE t_max END AS hi
  FROM top JOIN tbounds b USING (session_id)
)
SELECT win.view_id, t.session_id, {", ".join("t." + c for c in IMPORTANT_COLUMNS)}
FROM win JOIN telemetry_samples t ON t.session_id = win.session_id AND t.t_s BETWEEN win.lo AND win.hi
WHERE NOT coalesce(t.event = 'OK', false)"""
)
