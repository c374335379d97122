"""Fleet dashboard jobs: saved views over the scored fleet and their reports.

Each function takes ``(spark, data_dir)`` and reports on ``fleet``, a stored scored fleet such as
:func:`sortie.plans.scoring.session_scoring_run` writes. Without one it scores the sample feed first.
Views only filter: classes always come from the whole fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import WORST_N_VIEW
from sortie.operators import fleet as FL
from sortie.plans import scoring
from sortie.runtime import reliable_checkpoint
from sortie.sources import tables

VIEW_WORST_COLUMNS = (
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


def kept_sessions(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """(view, kept session) rows of every saved view over the scored fleet."""
    if fleet is None:
        fleet = scoring.scored_fleet(spark, data_dir, with_stamps=False)
    return FL.apply_views(fleet, tables.fleet_views(spark, data_dir))


def view_class_reasons(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Failure reasons inside each risk class, per saved view, over the sessions it keeps."""
    return FL.reason_by_risk_class(kept_sessions(spark, data_dir, fleet), ("view_id",))


def fleet_filter(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Which sessions each saved view keeps."""
    return kept_sessions(spark, data_dir, fleet).select(
        "view_id", "session_id", "risk_class", "reliability_score", "had_fail", "fail_reason"
    )


def filter_facets(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Options and bounds the fleet filters offer, from the whole scored fleet."""
    return FL.filter_facets(scoring.scored_fleet(spark, data_dir, with_stamps=False) if fleet is None else fleet)


def fleet_kpis(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Headline numbers per saved view, including views that keep nothing."""
    return FL.fleet_kpis(kept_sessions(spark, data_dir, fleet), tables.fleet_views(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Kept sessions per risk class, per view."""
    return FL.risk_distribution(kept_sessions(spark, data_dir, fleet))


def failure_reason_share(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Root-cause mix among failed sessions with a reason, per view."""
    return FL.failure_reason_share(kept_sessions(spark, data_dir, fleet))


def median_ttf_by_reason(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Exact median time to first failure per reason, per view."""
    return FL.median_ttf_by_reason(kept_sessions(spark, data_dir, fleet))


def approx_median_ttf_by_reason(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Approximate median time to first failure per reason, per view."""
    return FL.approx_median_ttf_by_reason(kept_sessions(spark, data_dir, fleet))


def failure_correlation(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of each feature with the failure flag, per view."""
    return FL.failure_correlation(kept_sessions(spark, data_dir, fleet))


def score_histogram(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Scores of each view in 25 equal-width bins."""
    return FL.score_histogram(kept_sessions(spark, data_dir, fleet))


def rolling_failure_rate(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Rolling failure rate over seven consecutive sessions in id order, per view."""
    return FL.rolling_failure_rate(kept_sessions(spark, data_dir, fleet))


def session_ranking(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """Worst-first list of every session each view keeps."""
    return FL.session_ranking(kept_sessions(spark, data_dir, fleet))


def view_worst_sessions(spark: SparkSession, data_dir: str, fleet: DataFrame | None = None) -> DataFrame:
    """The thirty least reliable sessions kept by each view."""
    top = FL.view_worst_sessions(kept_sessions(spark, data_dir, fleet), WORST_N_VIEW)
    return top.select("view_id", F.col("worst_rank").cast("int").alias("worst_rank"), *VIEW_WORST_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

KEPT_CTE = (
    scoring.scored_fleet_sql()
    + """,
kept AS (
  SELECT v.view_id, f.* FROM fleet f JOIN fleet_views v ON
    (v.risk_classes IS NULL OR list_contains(v.risk_classes, f.risk_class))
    AND (v.min_score IS NULL OR f.reliability_score >= v.min_score)
    AND (v.max_score IS NULL OR f.reliability_score <= v.max_score)
    AND (NOT coalesce(v.failed_only, false) OR f.had_fail = 1)
    AND (v.fail_reasons IS NULL OR len(v.fail_reasons) = 0 OR list_contains(v.fail_reasons, f.fail_reason))
),
population AS (
  SELECT * FROM kept WHERE had_fail = 1 AND fail_reason IS NOT NULL AND fail_reason <> ''
)"""
)

VIEW_CLASS_REASONS_SQL = (
    "WITH "
    + KEPT_CTE
    + """ SELECT view_id, risk_class, fail_reason, count(*)::BIGINT AS failures,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY view_id, risk_class) AS share,
  avg(time_to_first_fail_s) AS mttf_s, min(reliability_score) AS worst_score
FROM kept WHERE had_fail = 1 GROUP BY view_id, risk_class, fail_reason"""
)
FLEET_FILTER_SQL = (
    "WITH " + KEPT_CTE + " SELECT view_id, session_id, risk_class, reliability_score, had_fail, fail_reason FROM kept"
)
FILTER_FACETS_SQL = (
    "WITH "
    + scoring.scored_fleet_sql()
    + """ SELECT list_sort(list(DISTINCT risk_class) FILTER (WHERE risk_class IS NOT NULL)) AS risk_classes,
  list_sort(list(DISTINCT fail_reason) FILTER (WHERE trim(fail_reason) <> '')) AS fail_reasons,
  min(reliability_score) AS min_score, max(reliability_score) AS max_score
FROM fleet"""
)
FLEET_KPIS_SQL = (
    "WITH "
    + KEPT_CTE
    + """, agg AS (
  SELECT view_id, count(*) AS n, count_if(had_fail = 1) AS f,
    avg(CASE WHEN had_fail = 1 THEN time_to_first_fail_s END) AS mttf_s, min(reliability_score) AS worst_score
  FROM kept GROUP BY view_id
)
SELECT v.view_id, coalesce(n, 0)::BIGINT AS sessions, coalesce(f, 0)::BIGINT AS failures,
  coalesce(f::DOUBLE / nullif(n, 0), 0.0) AS failure_rate, mttf_s, worst_score
FROM fleet_views v LEFT JOIN agg USING (view_id)"""
)
RISK_DISTRIBUTION_SQL = (
    "WITH " + KEPT_CTE + " SELECT view_id, risk_class, count(*)::BIGINT AS sessions FROM kept GROUP BY 1, 2"
)
FAILURE_REASON_SHARE_SQL = (
    "WITH "
    + KEPT_CTE
    + """ SELECT view_id, fail_reason, count(*)::BIGINT AS sessions,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY view_id) AS share,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY view_id) * 100.0 AS share_pct
FROM population GROUP BY 1, 2"""
)
MEDIAN_TTF_BY_REASON_SQL = (
    "WITH "
    + KEPT_CTE
    + """ SELECT view_id, fail_reason, count(*)::BIGINT AS sessions,
  median(time_to_first_fail_s)::DOUBLE AS median_ttf_s
FROM population GROUP BY 1, 2"""
)
FAILURE_CORRELATION_SQL = (
    "WITH "
    + KEPT_CTE
    + """, wide AS (
  SELECT view_id,
    """
    + ",\n    ".join(
        f"CASE WHEN regr_sxx(had_fail::DOUBLE, {f}) * regr_syy(had_fail::DOUBLE, {f}) = 0 THEN NULL "
        f"ELSE regr_sxy(had_fail::DOUBLE, {f}) / sqrt(regr_sxx(had_fail::DOUBLE, {f}) * "
        f"regr_syy(had_fail::DOUBLE, {f})) END AS {f}"
        for f in FL.FEATURES
    )
    + """
  FROM kept GROUP BY view_id
)
SELECT view_id, feature, correlation FROM wide
UNPIVOT INCLUDE NULLS (correlation FOR feature IN ("""
    + ", ".join(FL.FEATURES)
    + "))"
)
SCORE_HISTOGRAM_SQL = (
    "WITH "
    + KEPT_CTE
    + """, b AS (SELECT view_id, min(reliability_score) AS lo, max(reliability_score) AS hi FROM kept GROUP BY 1),
binned AS (
  SELECT k.view_id, lo, hi, CASE WHEN hi = lo THEN 0
    ELSE least(24, floor((reliability_score - lo) * 25.0::DOUBLE / (hi - lo))) END::INTEGER AS bin
  FROM kept k JOIN b USING (view_id)
)
SELECT view_id, bin, lo + bin * ((hi - lo) / 25.0::DOUBLE) AS bin_lo,
  lo + (bin + 1) * ((hi - lo) / 25.0::DOUBLE) AS bin_hi, count(*)::BIGINT AS sessions
FROM binned GROUP BY view_id, bin, lo, hi"""
)
ROLLING_FAILURE_RATE_SQL = (
    "WITH "
    + KEPT_CTE
    + """, big AS (SELECT view_id FROM kept GROUP BY 1 HAVING count(*) > 5),
idx AS (
  SELECT view_id, session_id, had_fail,
    row_number() OVER (PARTITION BY view_id ORDER BY session_id) AS session_index
  FROM kept WHERE view_id IN (SELECT view_id FROM big)
)
SELECT view_id, session_index::BIGINT AS session_index, session_id, had_fail,
  avg(had_fail::DOUBLE) OVER (PARTITION BY view_id ORDER BY session_index ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
    AS rolling_fail_rate
FROM idx"""
)
SESSION_RANKING_SQL = (
    "WITH "
    + KEPT_CTE
    + """ SELECT view_id,
  row_number() OVER (PARTITION BY view_id ORDER BY round(reliability_score, 9), session_id)::BIGINT AS position,
  session_id FROM kept"""
)
VIEW_WORST_SESSIONS_SQL = (
    "WITH "
    + KEPT_CTE
    + """, r AS (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY round(reliability_score, 9), session_id) AS worst_rank
  FROM kept
)
SELECT view_id, worst_rank::INTEGER AS worst_rank, """
    + ", ".join(VIEW_WORST_COLUMNS)
    + f" FROM r WHERE worst_rank <= {WORST_N_VIEW}"
)


def fleet_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every dashboard panel for every saved view, as one long table.

    The scored fleet is computed and classed once; each panel (KPIs, class
    distribution, root causes overall and per class, median time to failure, correlations, score
    histogram, trend, worst sessions, default drill-down) is a DataFrame over
    the same kept sessions. Rows are ``(view_id, panel, row)`` with ``row``
    the panel row as JSON text. Each panel is also written as Parquet under
    ``<out>/<panel>`` when ``out_dir`` is given.
    """
    from sortie.plans import drilldown as drill  # the drill-down plans import this module

    fleet = scoring.scored_fleet(spark, data_dir)
    views = tables.fleet_views(spark, data_dir)
    kept = reliable_checkpoint(FL.apply_views(fleet, views))
    worst = FL.view_worst_sessions(kept, WORST_N_VIEW).select(
        "view_id", F.col("worst_rank").cast("int").alias("worst_rank"), *VIEW_WORST_COLUMNS
    )
    panels = {
        "kpis": FL.fleet_kpis(kept, views),
        "risk_distribution": FL.risk_distribution(kept),
        "failure_reason_share": FL.failure_reason_share(kept),
        "class_reasons": FL.reason_by_risk_class(kept, ("view_id",)),
        "median_ttf_by_reason": FL.median_ttf_by_reason(kept),
        "failure_correlation": FL.failure_correlation(kept),
        "score_histogram": FL.score_histogram(kept),
        "rolling_failure_rate": FL.rolling_failure_rate(kept),
        "worst_sessions": worst,
        "default_drilldown": drill.default_drilldown(spark, data_dir, kept),
    }
    out = None
    for name, df in panels.items():
        if out_dir:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            df = spark.read.parquet(f"{out_dir}/{name}")
        rows = df.select(
            "view_id", F.lit(name).alias("panel"), F.to_json(F.struct(*[c for c in df.columns if c != "view_id"])).alias("row")
        )
        out = rows if out is None else out.unionByName(rows)
    return out
