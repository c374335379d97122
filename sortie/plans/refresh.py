"""Keep a stored, scored fleet current as sessions are uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import RISK_CLASSES
from sortie.operators import ordering
from sortie.plans import loading, scoring
from sortie.runtime import output_dir
from sortie.sources import keyed, manifests, tables, versioned

TELEMETRY_DDL = (
    "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, "
    "cpu_load_pct DOUBLE, link_q DOUBLE, event STRING, fail_reason STRING"
)
# Sessions with their features and score, but without a class: that depends on the whole fleet.
SESSIONS_DDL = (
    "session_id STRING, duration_s BIGINT, had_fail INT, fail_reason STRING, first_fail_t_s BIGINT, "
    "generated_at STRING, rows_total BIGINT, warning_density DOUBLE, battery_sag_pct DOUBLE, "
    "link_drop_pct DOUBLE, overheat_pct DOUBLE, time_to_first_fail_s BIGINT, reliability_score DOUBLE"
)


def merge_sessions(spark: SparkSession, store: str, telemetry: DataFrame, stamps: DataFrame | None = None) -> DataFrame:
    """Merge sessions into the fleet stored under ``store`` and class the whole fleet anew.

    ``telemetry`` has all samples of each session in it; they replace earlier
    ones. Only these sessions are scored, and only their buckets of the
    ``telemetry`` and ``sessions`` tables are written. The classed fleet and
    its reports are published together in ``fleet``. Returns the fleet.
    """
    keyed.KeyedTable(spark, f"{store}/telemetry", TELEMETRY_DDL).replace(telemetry)
    sessions = keyed.KeyedTable(spark, f"{store}/sessions", SESSIONS_DDL)
    sessions.replace(scoring.scored_metrics(telemetry, stamps))
    version = versioned.new_version(f"{store}/fleet")
    classed = ordering.class_sessions(sessions.read()).table.select(*scoring.SCORED_FLEET_COLUMNS)
    stored = versioned.add_table(spark, version, "scored_fleet", classed)
    scoring.write_reports(stored, version)
    versioned.make_current(spark, version)
    return stored


def class_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Every session of the fleet ``now`` with its class and score in both fleets and what became of it."""
    before = before.select("session_id", F.col("risk_class").alias("previous_class"), F.col("reliability_score").alias("previous_score"))
    place = lambda c: F.array_position(F.array(*map(F.lit, RISK_CLASSES)), F.col(c))
    change = (
        F.when(F.col("previous_class").isNull(), "new")
        .when(place("risk_class") < place("previous_class"), "worse")
        .when(place("risk_class") > place("previous_class"), "better")
        .otherwise("same")
    )
    return now.join(before, "session_id", "left").select(
        "session_id", "previous_class", "risk_class", "previous_score", "reliability_score", change.alias("change")
    )


def fleet_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the fleet, merge the uploads into it and show whose class changed."""
    out = out_dir or output_dir(spark, "fleet_refresh")
    stamps = manifests.session_stamps(tables.flight_manifests(spark, data_dir))
    before = merge_sessions(spark, f"{out}/fleet", tables.telemetry_samples(spark, data_dir), stamps)
    uploaded = loading.telemetry_session_upsert(spark, data_dir, f"{out}/uploads")
    stamps = loading.stored_sessions(spark, f"{out}/uploads").read().select("session_id", "generated_at")
    return class_changes(before, merge_sessions(spark, f"{out}/fleet", uploaded, stamps))
