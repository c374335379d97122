"""Sample-feed jobs: normalisation, labels, latch, flags, key checks and table rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.operators import episodes, labels, quality, sessions
from sortie.runtime import output_dir, reliable_checkpoint
from sortie.sources import manifests, tables, versioned


def normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN readings become NULL and a missing failure reason becomes empty text."""
    return labels.normalize_samples(tables.telemetry_samples(spark, data_dir))


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel every sample from its sensors by the warning thresholds."""
    return labels.event_labels(tables.telemetry_samples(spark, data_dir))


def failure_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """From each session's first FAIL row on, every sample is FAIL with that reason."""
    latched = labels.failure_latch(tables.telemetry_samples(spark, data_dir))
    return latched.select("session_id", "t_s", "event", "fail_reason")


def sample_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample failure, warning, bucket and threshold-breach flags."""
    return labels.sample_flags(tables.telemetry_samples(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (session, second) key of the feed that occurs more than once."""
    return quality.key_violations(tables.telemetry_samples(spark, data_dir))


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: sampled and missing seconds of its span, gap runs and repeated rows."""
    return quality.sample_coverage(tables.telemetry_samples(spark, data_dir))


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed session entry of every manifest."""
    return manifests.manifest_entries(tables.flight_manifests(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests against the feed: missing telemetry, unlisted sessions, duration mismatches."""
    return quality.manifest_reconciliation(
        tables.telemetry_samples(spark, data_dir), tables.flight_manifests(spark, data_dir)
    )


def rebuild_tables(spark: SparkSession, telemetry: DataFrame, manifest_table: DataFrame, root: str) -> DataFrame:
    """Rebuild the telemetry and sessions tables under ``root`` unless a key repeats.

    Keys are checked before anything is written. On success both tables are
    published together as a new version; on rejection the current version
    stays untouched. Returns one row: status, violating keys, rows, sessions.
    """
    counts = reliable_checkpoint(quality.feed_counts(telemetry))
    row = counts.first()
    status = "rejected" if row["violating_keys"] > 0 else "written"
    if status == "written":
        versioned.publish(
            spark,
            root,
            {
                "telemetry": labels.normalize_samples(telemetry),
                "sessions": sessions.sessions_table(telemetry, manifests.session_stamps(manifest_table)),
            },
        )
    return counts.select(F.lit(status).alias("status"), "violating_keys", "telemetry_rows", "sessions")


def feed_table_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild both tables from the whole sample feed, refusing while any key repeats."""
    root = out_dir or output_dir(spark, "feed_tables")
    return rebuild_tables(
        spark, tables.telemetry_samples(spark, data_dir), tables.flight_manifests(spark, data_dir), root
    )


def distinct_rows(samples: DataFrame) -> DataFrame:
    """Every different row with its number of ``copies`` and of different rows of its key, ``versions``.

    The feed is shuffled once, by key: equal rows have equal keys, so they
    are merged and their key's rows counted where they are. Rows without a
    session or time contradict nothing.
    """
    keys = ["session_id", "t_s"]
    merged = samples.repartition(*keys).groupBy(*samples.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return merged.withColumn("versions", F.when(F.expr("session_id IS NULL OR t_s IS NULL"), 1).otherwise(versions))


def repair_tables(spark: SparkSession, telemetry: DataFrame, manifest_table: DataFrame, root: str) -> DataFrame:
    """Load a feed with repeated keys: merge exact repeats, quarantine contradictory samples.

    Publishes four tables under ``root`` together, replacing the current ones:
    ``telemetry`` (one row per key), ``quarantine`` (every different row of the
    keys whose rows disagree), ``sessions`` (from that telemetry) and
    ``load_counts`` (rows read, merged, quarantined and loaded). Returns the
    telemetry table.
    """
    version = versioned.new_version(root)
    samples = labels.normalize_samples(telemetry)
    rows = versioned.add_table(spark, version, "distinct_rows", distinct_rows(samples))
    quarantine = versioned.add_table(spark, version, "quarantine", rows.where("versions > 1").select(*samples.columns))
    loaded = versioned.add_table(spark, version, "telemetry", rows.where("versions = 1").select(*samples.columns))
    versioned.add_table(spark, version, "sessions", sessions.sessions_table(loaded, manifests.session_stamps(manifest_table)))
    read = rows.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("different")).first()
    counts = (read["read"], read["read"] - read["different"], quarantine.count(), loaded.count())
    versioned.add_table(spark, version, "load_counts", spark.createDataFrame(
        [counts], "rows_read BIGINT, rows_merged BIGINT, rows_quarantined BIGINT, rows_loaded BIGINT"))
    versioned.make_current(spark, version)
    return loaded


def feed_repair_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the stored tables from a feed with repeated keys; returns the telemetry table."""
    root = out_dir or output_dir(spark, "repaired_feed")
    return repair_tables(spark, tables.telemetry_samples(spark, data_dir), tables.flight_manifests(spark, data_dir), root)


def degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stretch in which battery, link or temperature stays past its threshold."""
    return episodes.degradation_episodes(tables.telemetry_samples(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _reading(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


NORMALIZE_SAMPLES_SQL = f"""SELECT session_id, t_s, {_reading("voltage_v")} AS voltage_v,
  {_reading("current_a")} AS current_a, {_reading("temp_c")} AS temp_c,
  {_reading("cpu_load_pct")} AS cpu_load_pct, {_reading("link_q")} AS link_q, event,
  coalesce(fail_reason, '') AS fail_reason
FROM telemetry_samples"""

FEED_REPAIR_LOAD_SQL = f"""WITH d AS (SELECT DISTINCT * FROM ({NORMALIZE_SAMPLES_SQL}))
SELECT * FROM d WHERE (session_id, t_s) IN (SELECT (session_id, t_s) FROM d GROUP BY session_id, t_s HAVING count(*) = 1)"""

# Runs by the difference of a second and its rank, which stays the same within a run.
DEGRADATION_EPISODES_SQL = f"""WITH b AS (
  SELECT session_id, t_s, 'voltage_v' AS signal, voltage_v AS v, -voltage_v AS badness FROM telemetry_samples
  WHERE {_reading("voltage_v")} < 13.2::DOUBLE
  UNION ALL SELECT session_id, t_s, 'link_q', link_q, -link_q FROM telemetry_samples WHERE {_reading("link_q")} < 0.45::DOUBLE
  UNION ALL SELECT session_id, t_s, 'temp_c', temp_c, temp_c FROM telemetry_samples WHERE {_reading("temp_c")} > 85.0::DOUBLE
),
s AS (SELECT session_id, signal, t_s, max({{'b': badness, 'v': v}}) AS worst FROM b GROUP BY ALL),
r AS (SELECT *, t_s - row_number() OVER (PARTITION BY session_id, signal ORDER BY t_s) AS run FROM s),
f AS (SELECT session_id, min(t_s) AS fail_t FROM telemetry_samples WHERE event = 'FAIL' GROUP BY session_id)
SELECT r.session_id, signal, min(t_s) AS start_t_s, max(t_s) AS end_t_s, count(*) AS seconds, max(worst).v AS worst_value,
  coalesce(min(t_s) >= any_value(fail_t), false) AS after_failure
FROM r LEFT JOIN f USING (session_id) GROUP BY r.session_id, signal, run"""

EVENT_LABELS_SQL = f"""SELECT session_id, t_s,
  CASE WHEN coalesce({_reading("temp_c")} > 85.0::DOUBLE, false) THEN 'WARN_TEMP'
    WHEN coalesce({_reading("link_q")} < 0.45::DOUBLE, false) THEN 'WARN_LINK'
    WHEN coalesce({_reading("voltage_v")} < 13.2::DOUBLE, false) THEN 'WARN_BATTERY' ELSE 'OK' END AS label
FROM telemetry_samples"""

FAILURE_LATCH_SQL = """WITH latch AS (
  SELECT session_id, min(t_s) AS lt, min({'t': t_s, 'r': coalesce(fail_reason, '')}).r AS lr
  FROM telemetry_samples WHERE event = 'FAIL' GROUP BY session_id
)
SELECT t.session_id, t.t_s,
  CASE WHEN lt IS NOT NULL AND t.t_s >= lt THEN 'FAIL' ELSE t.event END AS event,
  CASE WHEN lt IS NOT NULL AND t.t_s >= lt THEN lr ELSE '' END AS fail_reason
FROM telemetry_samples t LEFT JOIN latch USING (session_id)"""

SAMPLE_FLAGS_SQL = f"""SELECT session_id, t_s,
  coalesce(event = 'FAIL', false) AS is_fail,
  coalesce(starts_with(event, 'WARN'), false) AS is_warn,
  CASE WHEN event = 'FAIL' THEN 'FAIL' WHEN starts_with(event, 'WARN') THEN 'WARN' ELSE 'OK' END AS bucket,
  coalesce({_reading("voltage_v")} < 13.2::DOUBLE, false) AS battery_sag,
  coalesce({_reading("link_q")} < 0.45::DOUBLE, false) AS link_drop,
  coalesce({_reading("temp_c")} > 85.0::DOUBLE, false) AS overheat
FROM telemetry_samples"""

KEY_VIOLATIONS_SQL = """WITH d AS (
  SELECT session_id, t_s, count(*) AS c FROM telemetry_samples
  GROUP BY session_id, t_s, voltage_v, current_a, temp_c, cpu_load_pct, link_q, event, fail_reason
)
SELECT session_id, t_s, sum(c)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows
FROM d GROUP BY session_id, t_s HAVING sum(c) > 1"""

# Gap runs counted from each sampled second's predecessor, a method independent of the job's.
SAMPLE_COVERAGE_SQL = """WITH s AS (SELECT session_id, t_s, count(*) AS c FROM telemetry_samples GROUP BY 1, 2),
g AS (SELECT *, t_s - lag(t_s) OVER (PARTITION BY session_id ORDER BY t_s) AS step FROM s)
SELECT session_id, min(t_s) AS t_min, max(t_s) AS t_max, max(t_s) - min(t_s) + 1 AS span_s,
  count(*) AS sampled_seconds, max(t_s) - min(t_s) + 1 - count(*) AS missing_seconds,
  count_if(step > 1) AS gap_runs, sum(c)::BIGINT AS rows_total, sum(c)::BIGINT - count(*) AS repeated_rows,
  count(*)::DOUBLE / (max(t_s) - min(t_s) + 1) AS coverage
FROM g GROUP BY session_id"""

MANIFEST_ENTRIES_SQL = """SELECT batch_id, (pos - 1)::INTEGER AS position, e.session_id, e.duration_s::BIGINT AS duration_s,
  e.file, generated_at
FROM (SELECT batch_id, generated_at, unnest(sessions) AS e, generate_subscripts(sessions, 1) AS pos
      FROM flight_manifests)"""

MANIFEST_RECONCILIATION_SQL = """WITH entries AS (
  SELECT batch_id, pos, e.session_id AS session_id, e.duration_s AS duration_s
  FROM (SELECT batch_id, unnest(sessions) AS e, generate_subscripts(sessions, 1) AS pos FROM flight_manifests)
  WHERE e.session_id IS NOT NULL
),
listed AS (
  SELECT session_id, count(*) AS listed_count, max({'b': batch_id, 'p': pos, 'd': duration_s}).d AS md
  FROM entries GROUP BY session_id
),
observed AS (SELECT session_id, max(t_s) + 1 AS td FROM telemetry_samples GROUP BY session_id)
SELECT coalesce(o.session_id, l.session_id) AS session_id, coalesce(l.listed_count, 0)::BIGINT AS listed_count,
  l.md::BIGINT AS manifest_duration_s, o.td::BIGINT AS telemetry_duration_s,
  CASE WHEN l.session_id IS NOT NULL AND o.session_id IS NULL THEN 'missing_telemetry'
    WHEN o.session_id IS NOT NULL AND l.session_id IS NULL THEN 'unlisted'
    WHEN l.md IS NOT NULL AND o.td IS NOT NULL AND l.md <> o.td THEN 'duration_mismatch'
    ELSE 'ok' END AS status
FROM observed o FULL OUTER JOIN listed l ON o.session_id = l.session_id"""

FEED_TABLE_REBUILD_SQL = """WITH k AS (SELECT session_id, t_s, count(*) AS c FROM telemetry_samples GROUP BY 1, 2)
SELECT CASE WHEN count_if(c > 1) > 0 THEN 'rejected' ELSE 'written' END AS status,
  count_if(c > 1)::BIGINT AS violating_keys, sum(c)::BIGINT AS telemetry_rows,
  count(DISTINCT session_id)::BIGINT AS sessions
FROM k"""
