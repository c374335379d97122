"""From uploaded logs to every dashboard report, through stored tables only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import TELEMETRY_COLUMNS, WORST_N_VIEW
from sortie.operators import fleet as FL
from sortie.operators import ordering, scoring, sessions
from sortie.plans import loading
from sortie.plans.scoring import SCORED_FLEET_COLUMNS, write_fleet_csv
from sortie.runtime import output_dir, reliable_checkpoint
from sortie.sources import raw_logs, tables, versioned


def score_stored_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Score the sessions stored under ``store`` from its telemetry and publish the classed fleet.

    A stored session without samples has zero features. The fleet is also
    exported as CSV beside the table. Returns the stored fleet.
    """
    telemetry = loading.stored_telemetry(spark, store).read().select(*TELEMETRY_COLUMNS)
    featured = sessions.add_features(loading.stored_sessions(spark, store).read(), telemetry)
    classed = ordering.class_sessions(reliable_checkpoint(scoring.add_reliability_score(featured))).table
    version = versioned.new_version(f"{store}/fleet")
    fleet = versioned.add_table(spark, version, "scored_fleet", classed.select(*SCORED_FLEET_COLUMNS))
    write_fleet_csv(fleet, f"{version}/scored_fleet_csv")
    versioned.make_current(spark, version)
    return fleet


def fleet_reports(fleet: DataFrame, views: DataFrame) -> DataFrame:
    """Every report of every view over a stored fleet, as (view_id, report, item, value)."""
    kept = reliable_checkpoint(FL.apply_views(fleet, views))
    kpis = FL.fleet_kpis(kept, views)
    kpis = kpis.select("view_id", *[F.col(c).cast("double").alias(c) for c in kpis.columns if c != "view_id"])

    def report(name: str, rows: DataFrame, item: str | Column, value: str) -> DataFrame:
        item = F.col(item) if isinstance(item, str) else item
        return rows.select("view_id", F.lit(name).alias("report"), item.cast("string").alias("item"), F.col(value).cast("double").alias("value"))

    reports = [
        report("kpi", kpis.unpivot("view_id", [c for c in kpis.columns if c != "view_id"], "item", "value"), "item", "value"),
        report("risk_class", FL.risk_distribution(kept), "risk_class", "sessions"),
        report("reason_share", FL.failure_reason_share(kept), "fail_reason", "share"),
        report("median_ttf", FL.median_ttf_by_reason(kept), "fail_reason", "median_ttf_s"),
        report("correlation", FL.failure_correlation(kept), "feature", "correlation"),
        report("score_bin", FL.score_histogram(kept), "bin", "sessions"),
        report("trend", FL.rolling_failure_rate(kept), "session_id", "rolling_fail_rate"),
        report("worst", FL.view_worst_sessions(kept, WORST_N_VIEW), "session_id", "reliability_score"),
    ]
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out


def logs_to_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the uploads into the stored tables, score the stored sessions and report on the stored fleet."""
    store = out_dir or output_dir(spark, "logs_to_dashboard")
    loading.merge_batches(spark, store, raw_logs.classify_files(tables.log_files(spark, data_dir)))
    return fleet_reports(score_stored_sessions(spark, store), tables.fleet_views(spark, data_dir))
