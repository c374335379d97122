"""Jobs on how readings and failures develop over flight time, levels and generation batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortie.operators import sessions, trends
from sortie.plans import feed, scoring
from sortie.runtime import output_dir, reliable_checkpoint
from sortie.sources import tables

MINUTE, HOUR = 60, 3600


def telemetry_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every session in minutes and hours, stored, so that charts need not read the samples.

    Replaces ``<out_dir>/minutes`` and ``<out_dir>/rollup`` and returns the latter. Hours are added up
    from the stored minutes.
    """
    out = out_dir or output_dir(spark, "telemetry_rollup")
    trends.rollup_parts(tables.telemetry_samples(spark, data_dir), MINUTE).write.mode("overwrite").parquet(f"{out}/minutes")
    minutes = spark.read.parquet(f"{out}/minutes")
    trends.finish_rollup(minutes.unionByName(trends.widen(minutes, HOUR))).write.mode("overwrite").parquet(f"{out}/rollup")
    return spark.read.parquet(f"{out}/rollup")


def failure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a session is to be without failure after a given flight time."""
    return trends.failure_survival(reliable_checkpoint(sessions.session_time_bounds(tables.telemetry_samples(spark, data_dir))))


def failure_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per flight hour at each battery, link and temperature level."""
    telemetry = tables.telemetry_samples(spark, data_dir)
    return trends.failure_rate_by_level(telemetry, sessions.session_time_bounds(telemetry))


def batch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether newer generation batches fly more reliably than those before."""
    return trends.batch_reliability(scoring.scored_fleet(spark, data_dir, with_stamps=False), tables.flight_manifests(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_SIGNAL_STATS = ", ".join(f"{f}({feed._reading(c)}) AS {c}_{n}" for c in trends.SIGNALS for n, f in (("min", "min"), ("mean", "avg"), ("max", "max")))
TELEMETRY_ROLLUP_SQL = f"""SELECT session_id, width_s, (floor(t_s / width_s) * width_s)::BIGINT AS start_t_s, count(*) AS samples,
  count_if(starts_with(event, 'WARN')) AS warn_samples, count_if(event = 'FAIL') AS fail_samples, {_SIGNAL_STATS}
FROM telemetry_samples, (SELECT unnest([60, 3600])::BIGINT AS width_s) GROUP BY ALL"""

_BOUNDS_CTE = "b AS (SELECT session_id, max(t_s) AS t_max, min(t_s) FILTER (WHERE event = 'FAIL') AS fail_t FROM telemetry_samples GROUP BY session_id)"

FAILURE_SURVIVAL_SQL = f"""WITH {_BOUNDS_CTE},
r AS (SELECT f.fail_t AS t_s, (SELECT count(*) FROM b WHERE coalesce(fail_t, t_max) >= f.fail_t) AS at_risk, count(*) AS failures
  FROM b f WHERE fail_t IS NOT NULL GROUP BY f.fail_t)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY t_s) AS survival FROM r"""

_USABLE = lambda c: f"CASE WHEN NOT isnan({c}) AND abs({c}) <= 1000000 THEN {c} END"
FAILURE_RATE_BY_LEVEL_SQL = f"""WITH {_BOUNDS_CTE},
s AS (SELECT session_id, t_s, any_value(fail_t) AS fail_t, floor(5 * min({_USABLE("voltage_v")})) AS voltage_v,
    floor(20 * min({_USABLE("link_q")})) AS link_q, floor(max({_USABLE("temp_c")}) / 5) AS temp_c
  FROM telemetry_samples JOIN b USING (session_id) WHERE fail_t IS NULL OR t_s < fail_t GROUP BY session_id, t_s),
l AS (SELECT session_id, t_s, fail_t, signal, level::BIGINT AS level FROM (UNPIVOT s ON voltage_v, link_q, temp_c INTO NAME signal VALUE level)),
w AS (SELECT *, fail_t IS NOT NULL AND t_s = max(t_s) OVER (PARTITION BY session_id, signal) AS failed FROM l)
SELECT signal, level, count(*) AS seconds, count_if(failed) AS failures, 3600.0::DOUBLE * count_if(failed) / count(*) AS failures_per_hour
FROM w GROUP BY signal, level"""

BATCH_RELIABILITY_SQL = (
    "WITH "
    + scoring.scored_fleet_sql(stamped=False)
    + """,
listed AS (SELECT DISTINCT batch_id, e.session_id AS session_id FROM (SELECT batch_id, unnest(sessions) AS e FROM flight_manifests) WHERE e.session_id IS NOT NULL),
own AS (SELECT session_id, max(batch_id) AS batch_id FROM listed GROUP BY session_id),
s AS (SELECT own.batch_id, f.* FROM own JOIN fleet f USING (session_id)),
c AS (SELECT m.batch_id, (SELECT count(*) FROM s WHERE s.batch_id = m.batch_id) AS sessions,
    (SELECT count(*) FROM listed l WHERE l.batch_id = m.batch_id AND l.session_id NOT IN (SELECT session_id FROM telemetry_samples)) AS missing_logs,
    (SELECT count(*) FROM s WHERE s.batch_id = m.batch_id AND had_fail = 1) AS failures,
    (SELECT avg(reliability_score) FROM s WHERE s.batch_id = m.batch_id) AS mean_score,
    (SELECT count(*) FROM s WHERE s.batch_id = m.batch_id AND risk_class = 'HIGH') AS high_risk
  FROM flight_manifests m)
SELECT batch_id, sessions, missing_logs, failures, coalesce(failures / nullif(sessions, 0), 0.0) AS failure_rate, mean_score, high_risk,
  coalesce((SELECT sum(e.failures) / nullif(sum(e.sessions), 0) FROM c e WHERE e.batch_id < c.batch_id), 0.0) AS earlier_failure_rate
FROM c"""
)
