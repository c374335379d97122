"""The scoring job: sessions, features, score, risk classes and its reports.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame over
the tables in ``data_dir``. ``*_SQL`` constants state the same results as
DuckDB SQL over those tables registered as views under their names; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.config import (
    CSV_WRITE_OPTIONS,
    DEFAULT_FRACTIONS,
    DEFAULT_THRESHOLDS,
    DEFAULT_WEIGHTS,
    RISK_CLASSES,
    WORST_N_SUMMARY,
    RiskFractions,
    Thresholds,
    Weights,
)
from sortie.functions import columns as C
from sortie.operators import fleet as FL
from sortie.operators import cause_fit, episodes, ordering, scoring, selection, sessions, weight_fit
from sortie.operators.ordering import RiskCalibration
from sortie.runtime import output_dir, reliable_checkpoint
from sortie.sources import manifests, tables

SCORED_FLEET_COLUMNS = sessions.METRICS_COLUMNS + (
    "reliability_score",
    "risk_class",
    "risk_threshold_high",
    "risk_threshold_medium",
)
WORST_COLUMNS = (
    "session_id",
    "had_fail",
    "fail_reason",
    "time_to_first_fail_s",
    "warning_density",
    "battery_sag_pct",
    "link_drop_pct",
    "overheat_pct",
    "reliability_score",
    "risk_class",
)

# Spark DDL of the scored fleet, used to read its CSV export back.
SCORED_FLEET_DDL = (
    "session_id STRING, duration_s BIGINT, had_fail INT, fail_reason STRING, first_fail_t_s BIGINT, "
    "generated_at STRING, rows_total BIGINT, warning_density DOUBLE, battery_sag_pct DOUBLE, "
    "link_drop_pct DOUBLE, overheat_pct DOUBLE, time_to_first_fail_s BIGINT, reliability_score DOUBLE, "
    "risk_class STRING, risk_threshold_high DOUBLE, risk_threshold_medium DOUBLE"
)


# ---------------------------------------------------------------------------
# Building blocks shared by the jobs


def scored_metrics(
    telemetry: DataFrame,
    stamps: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Session metrics with ``reliability_score`` added."""
    return scoring.add_reliability_score(sessions.session_metrics(telemetry, stamps, thresholds), weights)


def calibrate(
    telemetry: DataFrame,
    stamps: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    weights: Weights = DEFAULT_WEIGHTS,
    fractions: RiskFractions = DEFAULT_FRACTIONS,
) -> RiskCalibration:
    """Score every session and assign ranks and risk classes over the whole fleet."""
    return ordering.risk_classes(scored_metrics(telemetry, stamps, thresholds, weights), fractions)


def classed_fleet(telemetry: DataFrame, stamps: DataFrame | None = None) -> RiskCalibration:
    """Score every session, store the fleet, and class it by its two boundary sessions; nobody gets a rank."""
    return ordering.class_sessions(reliable_checkpoint(scored_metrics(telemetry, stamps)))


def scored_fleet(spark: SparkSession, data_dir: str, with_stamps: bool = True) -> DataFrame:
    """The scored fleet (sixteen columns), stored and classed over the whole fleet first.

    Every fleet report filters this table and never classes it again.
    """
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir)) if with_stamps else None
    cal = classed_fleet(tables.telemetry_samples(spark, data_dir), stamps)
    return cal.table.select(*SCORED_FLEET_COLUMNS)


def worst_first_rows(calibrated: DataFrame, n: int) -> DataFrame:
    """The first ``n`` sessions in worst-first order, with ``worst_rank``."""
    return calibrated.where(F.col("class_rank") <= n).select(
        F.col("class_rank").cast("int").alias("worst_rank"), *WORST_COLUMNS
    )


def summarize_fleet(fleet: DataFrame, cal: RiskCalibration | None = None) -> DataFrame:
    """One-line fleet summary over a scored fleet."""
    failed = F.col("had_fail") == 1
    agg = fleet.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(failed).alias("failures"),
        F.avg(F.when(failed, F.col("time_to_first_fail_s"))).alias("mttf_s"),
        F.min("reliability_score").alias("worst_score"),
        *[F.count_if(F.col("risk_class") == c).alias(f"{c.lower()}_count") for c in RISK_CLASSES],
        F.min("risk_threshold_high").alias("risk_threshold_high"),
        F.min("risk_threshold_medium").alias("risk_threshold_medium"),
    )
    return agg.select(
        "sessions",
        "failures",
        F.coalesce(F.try_divide(F.col("failures").cast("double"), F.col("sessions")), F.lit(0.0)).alias(
            "failure_rate"
        ),
        "mttf_s",
        "worst_score",
        "high_count",
        "medium_count",
        "low_count",
        "risk_threshold_high",
        "risk_threshold_medium",
    )


# ---------------------------------------------------------------------------
# Jobs


def sessions_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per session (duration, failure flag, first failure and reason, manifest stamp), stored.

    Replaces the table at ``<out_dir>/sessions`` and returns it as stored.
    """
    path = f"{out_dir or output_dir(spark, 'sessions_table')}/sessions"
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir))
    sessions.sessions_table(tables.telemetry_samples(spark, data_dir), stamps).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions table plus sample count and the four reliability features."""
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir))
    return sessions.session_metrics(tables.telemetry_samples(spark, data_dir), stamps)


def reliability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's 0..100 reliability score; lower is worse."""
    return scored_metrics(tables.telemetry_samples(spark, data_dir)).select("session_id", "reliability_score")


def score_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's five weighted penalties, their total and the score."""
    return scoring.score_penalties(sessions.session_metrics(tables.telemetry_samples(spark, data_dir)))


def risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst-first rank and HIGH / MEDIUM / LOW class of every session."""
    cal = calibrate(tables.telemetry_samples(spark, data_dir))
    return cal.table.select("session_id", "reliability_score", "class_rank", "risk_class")


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class sizes and the scores at the last HIGH and last MEDIUM ranks."""
    cal = classed_fleet(tables.telemetry_samples(spark, data_dir))
    rows = [] if cal.n_sessions == 0 else [
        (cal.n_sessions, cal.n_high, cal.n_medium, cal.threshold_high, cal.threshold_medium)
    ]
    return spark.createDataFrame(
        rows,
        "n_sessions BIGINT, n_high BIGINT, n_medium BIGINT, risk_threshold_high DOUBLE, risk_threshold_medium DOUBLE",
    )


def worst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten least reliable sessions and why they failed."""
    worst = selection.worst_rows(scored_fleet(spark, data_dir, with_stamps=False), WORST_N_SUMMARY)
    place = F.row_number().over(Window.orderBy(*C.worst_first()))  # over these few rows only
    return worst.select(place.cast("int").alias("worst_rank"), *WORST_COLUMNS)


def session_scoring_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job end to end.

    Writes the scored fleet as Parquet (``<out>/scored_fleet``, replacing the
    previous table) and as a CSV export with a header
    (``<out>/scored_fleet_csv``, overwriting), reports on the stored table
    (see :func:`write_reports`) and returns it.
    """
    out = out_dir or output_dir(spark, "scoring_run")
    fleet = scored_fleet(spark, data_dir)
    fleet.write.mode("overwrite").parquet(f"{out}/scored_fleet")
    stored = spark.read.parquet(f"{out}/scored_fleet")
    write_fleet_csv(stored, f"{out}/scored_fleet_csv")
    write_reports(stored, out)
    return stored


def write_reports(fleet: DataFrame, out: str) -> None:
    """Store the one-line summary and the ten worst sessions of a stored fleet as JSON lines."""
    summarize_fleet(fleet).write.mode("overwrite").json(f"{out}/fleet_summary")
    worst = fleet.orderBy(*C.worst_first()).limit(WORST_N_SUMMARY).select(*WORST_COLUMNS)
    worst.write.mode("overwrite").json(f"{out}/worst_sessions")


def weak_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """What battery, link and thermal trouble cost the fleet, and which failures the sensors bear out."""
    return episodes.weak_subsystems(tables.telemetry_samples(spark, data_dir))


def penalty_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each kind of early degradation goes with failing, learned from the fleet."""
    return weight_fit.fit_penalty_weights(weight_fit.early_features(tables.telemetry_samples(spark, data_dir)))


def likely_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What probably caused each failure that was logged without a usable reason."""
    return cause_fit.likely_causes(sessions.session_metrics(tables.telemetry_samples(spark, data_dir)))


def write_fleet_csv(fleet: DataFrame, path: str) -> None:
    """CSV export of a scored fleet with a header, overwriting.

    Empty text is written quoted (``""``) and NULL as nothing, so a reader
    can tell a blank reason from a missing failure time.
    """
    fleet.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_fleet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored-fleet CSV export with the declared column types."""
    df = spark.read.schema(SCORED_FLEET_DDL).option("header", True).option("enforceSchema", False).csv(path, multiLine=True)
    return df.withColumn("fail_reason", F.coalesce("fail_reason", F.lit(""))).withColumn(
        "generated_at", F.coalesce("generated_at", F.lit(""))
    )


def metrics_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the scored fleet to CSV and read it back as the dashboard does."""
    out = out_dir or output_dir(spark, "metrics_csv")
    fleet = scored_fleet(spark, data_dir)
    write_fleet_csv(fleet, f"{out}/scored_fleet_csv")
    return read_fleet_csv(spark, f"{out}/scored_fleet_csv")


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, failures, failure rate, MTTF, worst score, class sizes and boundaries."""
    return summarize_fleet(scored_fleet(spark, data_dir, with_stamps=False))


# Stricter thresholds used to rescore the fleet.
STRICT_THRESHOLDS = Thresholds(battery_sag_v=13.5, link_drop_q=0.50, overheat_c=80.0)
# Alternative class fractions: 10% HIGH, 25% MEDIUM.
NARROW_FRACTIONS = RiskFractions(high=0.10, medium=0.25)


def session_metrics_custom_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = STRICT_THRESHOLDS
) -> DataFrame:
    """Rescore the fleet with other sensor thresholds; weights unchanged."""
    df = scored_metrics(tables.telemetry_samples(spark, data_dir), thresholds=thresholds)
    return df.select(
        "session_id", "battery_sag_pct", "link_drop_pct", "overheat_pct", "warning_density", "reliability_score"
    )


def risk_classes_custom_fractions(
    spark: SparkSession, data_dir: str, fractions: RiskFractions = NARROW_FRACTIONS
) -> DataFrame:
    """Recalibrate risk classes with other class fractions."""
    cal = calibrate(tables.telemetry_samples(spark, data_dir), fractions=fractions)
    return cal.table.select(
        "session_id", "reliability_score", "class_rank", "risk_class", "risk_threshold_high", "risk_threshold_medium"
    )


def reason_by_risk_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure reasons inside each risk class: count, share, mean time to failure, worst score."""
    return FL.reason_by_risk_class(scored_fleet(spark, data_dir, with_stamps=False))


def degradation_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """First warning, first breach of each threshold and the breach's lead before the first failure."""
    return sessions.degradation_onset(tables.telemetry_samples(spark, data_dir))


def approx_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class boundary scores from a quantile sketch, for fleets too large to sort."""
    scored = reliable_checkpoint(scored_metrics(tables.telemetry_samples(spark, data_dir)).select("reliability_score"))
    return ordering.approx_risk_thresholds(scored)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views


def scored_fleet_sql(
    th: Thresholds = DEFAULT_THRESHOLDS,
    w: Weights = DEFAULT_WEIGHTS,
    fr: RiskFractions = DEFAULT_FRACTIONS,
    telemetry: str = "telemetry_samples",
    stamped: bool = True,
) -> str:
    """CTEs ``metrics``, ``scored``, ``sizes`` and ``fleet`` (the scored fleet) in DuckDB SQL."""
    stamps = (
        """stamps AS (
  SELECT e.session_id, max({'b': batch_id, 'p': pos, 'g': generated_at}).g AS generated_at
  FROM (SELECT batch_id, generated_at, unnest(sessions) AS e, generate_subscripts(sessions, 1) AS pos
        FROM flight_manifests) WHERE e.session_id IS NOT NULL GROUP BY e.session_id
),"""
        if stamped
        else "stamps AS (SELECT NULL::VARCHAR AS session_id, NULL::VARCHAR AS generated_at WHERE false),"
    )
    return f"""
clean AS (
  SELECT session_id, t_s, event, fail_reason,
    CASE WHEN isnan(voltage_v) THEN NULL ELSE voltage_v END AS v,
    CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS tc,
    CASE WHEN isnan(link_q) THEN NULL ELSE link_q END AS lq
  FROM {telemetry}
),
rollup AS (
  SELECT session_id, max(t_s) + 1 AS duration_s,
    min(CASE WHEN event = 'FAIL' THEN t_s END) AS first_fail_t_s,
    min(CASE WHEN event = 'FAIL' THEN {{'t': t_s, 'r': coalesce(fail_reason, '')}} END).r AS reason,
    count(*) AS rows_total,
    count_if(coalesce(starts_with(event, 'WARN'), false)) AS warn_rows,
    count_if(coalesce(v < {th.battery_sag_v}::DOUBLE, false)) AS bat_rows,
    count_if(coalesce(lq < {th.link_drop_q}::DOUBLE, false)) AS link_rows,
    count_if(coalesce(tc > {th.overheat_c}::DOUBLE, false)) AS heat_rows
  FROM clean GROUP BY session_id
),
{stamps}
metrics AS (
  SELECT r.session_id, r.duration_s::BIGINT AS duration_s,
    CAST(r.first_fail_t_s IS NOT NULL AS INTEGER) AS had_fail,
    CASE WHEN r.first_fail_t_s IS NOT NULL THEN r.reason ELSE '' END AS fail_reason,
    r.first_fail_t_s::BIGINT AS first_fail_t_s,
    coalesce(s.generated_at, '') AS generated_at,
    r.rows_total::BIGINT AS rows_total,
    r.warn_rows::DOUBLE / r.rows_total AS warning_density,
    r.bat_rows::DOUBLE / r.rows_total AS battery_sag_pct,
    r.link_rows::DOUBLE / r.rows_total AS link_drop_pct,
    r.heat_rows::DOUBLE / r.rows_total AS overheat_pct,
    r.first_fail_t_s::BIGINT AS time_to_first_fail_s
  FROM rollup r LEFT JOIN stamps s ON r.session_id = s.session_id
),
penalized AS (
  SELECT *, {w.fail}::DOUBLE * had_fail AS fail_penalty, {w.warn}::DOUBLE * warning_density AS warn_penalty,
    {w.battery}::DOUBLE * battery_sag_pct AS battery_penalty, {w.link}::DOUBLE * link_drop_pct AS link_penalty,
    {w.temp}::DOUBLE * overheat_pct AS temp_penalty
  FROM metrics
),
scored AS (
  SELECT *, fail_penalty + warn_penalty + battery_penalty + link_penalty + temp_penalty AS total_penalty,
    least(greatest(100.0::DOUBLE - (fail_penalty + warn_penalty + battery_penalty + link_penalty + temp_penalty),
      0.0::DOUBLE), 100.0::DOUBLE) AS reliability_score
  FROM penalized
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(reliability_score, 9), session_id) AS class_rank FROM scored
),
sizes AS (
  SELECT count(*)::BIGINT AS n,
    greatest(1, round_even({fr.high}::DOUBLE * count(*), 0))::BIGINT AS n_high,
    greatest(1, round_even({fr.medium}::DOUBLE * count(*), 0))::BIGINT AS n_medium
  FROM scored
),
bounds AS (
  SELECT s.n, s.n_high, s.n_medium,
    (SELECT reliability_score FROM ranked WHERE class_rank = s.n_high) AS risk_threshold_high,
    (SELECT reliability_score FROM ranked WHERE class_rank = least(s.n_high + s.n_medium, s.n))
      AS risk_threshold_medium
  FROM sizes s
),
fleet AS (
  SELECT ranked.*, CASE WHEN class_rank <= b.n_high THEN 'HIGH'
      WHEN class_rank <= b.n_high + b.n_medium THEN 'MEDIUM' ELSE 'LOW' END AS risk_class,
    b.risk_threshold_high, b.risk_threshold_medium
  FROM ranked, bounds b
)"""


_FLEET_SELECT = ", ".join(SCORED_FLEET_COLUMNS)
_WORST_SELECT = ", ".join(WORST_COLUMNS)

SESSIONS_TABLE_SQL = (
    "WITH "
    + scored_fleet_sql()
    + " SELECT session_id, duration_s, had_fail, fail_reason, first_fail_t_s, generated_at FROM metrics"
)
SESSION_METRICS_SQL = "WITH " + scored_fleet_sql() + " SELECT * FROM metrics"
RELIABILITY_SCORE_SQL = "WITH " + scored_fleet_sql() + " SELECT session_id, reliability_score FROM scored"
SCORE_PENALTIES_SQL = (
    "WITH "
    + scored_fleet_sql()
    + " SELECT session_id, fail_penalty, warn_penalty, battery_penalty, link_penalty, temp_penalty,"
    " total_penalty, reliability_score FROM scored"
)
RISK_CLASSES_SQL = (
    "WITH " + scored_fleet_sql() + " SELECT session_id, reliability_score, class_rank, risk_class FROM fleet"
)
RISK_THRESHOLDS_SQL = (
    "WITH "
    + scored_fleet_sql()
    + " SELECT n AS n_sessions, n_high, n_medium, risk_threshold_high, risk_threshold_medium FROM bounds"
    " WHERE n > 0"
)
WORST_SESSIONS_SQL = (
    "WITH "
    + scored_fleet_sql()
    + f" SELECT class_rank::INTEGER AS worst_rank, {_WORST_SELECT} FROM fleet WHERE class_rank <= {WORST_N_SUMMARY}"
)
SESSION_SCORING_RUN_SQL = "WITH " + scored_fleet_sql() + f" SELECT {_FLEET_SELECT} FROM fleet"
METRICS_CSV_ROUNDTRIP_SQL = SESSION_SCORING_RUN_SQL
FLEET_SUMMARY_SQL = (
    "WITH "
    + scored_fleet_sql()
    + """ SELECT count(*)::BIGINT AS sessions, count_if(had_fail = 1)::BIGINT AS failures,
  coalesce(count_if(had_fail = 1)::DOUBLE / nullif(count(*), 0), 0.0) AS failure_rate,
  avg(CASE WHEN had_fail = 1 THEN time_to_first_fail_s END) AS mttf_s,
  min(reliability_score) AS worst_score,
  count_if(risk_class = 'HIGH')::BIGINT AS high_count,
  count_if(risk_class = 'MEDIUM')::BIGINT AS medium_count,
  count_if(risk_class = 'LOW')::BIGINT AS low_count,
  min(risk_threshold_high) AS risk_threshold_high, min(risk_threshold_medium) AS risk_threshold_medium
FROM fleet"""
)
SESSION_METRICS_CUSTOM_THRESHOLDS_SQL = (
    "WITH "
    + scored_fleet_sql(th=STRICT_THRESHOLDS)
    + " SELECT session_id, battery_sag_pct, link_drop_pct, overheat_pct, warning_density, reliability_score"
    " FROM scored"
)
RISK_CLASSES_CUSTOM_FRACTIONS_SQL = (
    "WITH "
    + scored_fleet_sql(fr=NARROW_FRACTIONS)
    + " SELECT session_id, reliability_score, class_rank, risk_class, risk_threshold_high,"
    " risk_threshold_medium FROM fleet"
)
REASON_BY_RISK_CLASS_SQL = (
    "WITH "
    + scored_fleet_sql(stamped=False)
    + """ SELECT risk_class, fail_reason, count(*)::BIGINT AS failures,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY risk_class) AS share,
  avg(time_to_first_fail_s) AS mttf_s, min(reliability_score) AS worst_score
FROM fleet WHERE had_fail = 1 GROUP BY risk_class, fail_reason"""
)
DEGRADATION_ONSET_SQL = f"""WITH clean AS (
  SELECT session_id, t_s, event,
    CASE WHEN isnan(voltage_v) THEN NULL ELSE voltage_v END AS v,
    CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS tc,
    CASE WHEN isnan(link_q) THEN NULL ELSE link_q END AS lq
  FROM telemetry_samples
),
firsts AS (
  SELECT session_id,
    min(t_s) FILTER (WHERE event = 'FAIL') AS first_fail_t_s,
    min(t_s) FILTER (WHERE starts_with(event, 'WARN')) AS first_warning_t_s,
    min(t_s) FILTER (WHERE v < {DEFAULT_THRESHOLDS.battery_sag_v}::DOUBLE) AS first_battery_sag_t_s,
    min(t_s) FILTER (WHERE lq < {DEFAULT_THRESHOLDS.link_drop_q}::DOUBLE) AS first_link_drop_t_s,
    min(t_s) FILTER (WHERE tc > {DEFAULT_THRESHOLDS.overheat_c}::DOUBLE) AS first_overheat_t_s
  FROM clean GROUP BY session_id
),
breach AS (
  SELECT *, (SELECT min(x) FROM unnest([first_battery_sag_t_s, first_link_drop_t_s, first_overheat_t_s]) AS u(x))
    AS earliest_breach_t_s
  FROM firsts
)
SELECT session_id, CAST(first_fail_t_s IS NOT NULL AS INTEGER) AS had_fail, first_fail_t_s, first_warning_t_s,
  first_battery_sag_t_s, first_link_drop_t_s, first_overheat_t_s, earliest_breach_t_s,
  first_fail_t_s - earliest_breach_t_s AS breach_lead_s
FROM breach"""

WEAK_SUBSYSTEMS_SQL = """WITH f AS (SELECT session_id, min({'t': t_s, 'r': coalesce(fail_reason, '')}) AS first
  FROM telemetry_samples WHERE event = 'FAIL' GROUP BY session_id),
x AS (SELECT t.session_id, f.first, unnest([
    {'subsystem': 'battery', 'weight': 20, 'reason': 'battery_sag', 'hit': voltage_v < 13.2::DOUBLE AND NOT isnan(voltage_v)},
    {'subsystem': 'link', 'weight': 15, 'reason': 'link_drop', 'hit': link_q < 0.45::DOUBLE AND NOT isnan(link_q)},
    {'subsystem': 'thermal', 'weight': 15, 'reason': 'overheat', 'hit': temp_c > 85.0::DOUBLE AND NOT isnan(temp_c)}]) AS u, t.t_s
  FROM telemetry_samples t LEFT JOIN f USING (session_id)),
p AS (SELECT session_id, u.subsystem AS subsystem, any_value(u.weight) AS weight, count_if(u.hit) / count(*) AS share,
    coalesce(any_value(first.r) = any_value(u.reason), false) AS blamed, coalesce(bool_or(u.hit AND t_s <= first.t), false) AS seen
  FROM x GROUP BY ALL)
SELECT subsystem, count_if(share > 0)::BIGINT AS affected_sessions, sum(weight * share) AS points_lost,
  count_if(blamed)::BIGINT AS blamed_failures, count_if(blamed AND seen)::BIGINT AS confirmed_failures
FROM p GROUP BY subsystem"""
