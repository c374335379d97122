"""Edge cases of ranking, scoring, fleet filters and key checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sortie.config import RiskFractions
from sortie.functions import columns as C
from sortie.operators import fleet, ordering, quality, scoring


def _scored(spark, scores):
    return spark.createDataFrame(
        [(f"S{i:06d}", float(s)) for i, s in enumerate(scores)], "session_id STRING, reliability_score DOUBLE"
    )


@pytest.mark.parametrize(
    "n,sizes",
    [(1, (1, 0, 0)), (2, (1, 1, 0)), (3, (1, 1, 1)), (5, (1, 2, 2)), (15, (3, 4, 8)), (25, (5, 8, 12)),
     (30, (6, 9, 15)), (35, (7, 10, 18))],
)
def test_class_sizes(spark, n, sizes):
    cal = ordering.risk_classes(_scored(spark, [50.0] * n))
    counts = {r["risk_class"]: r["count"] for r in cal.table.groupBy("risk_class").count().collect()}
    assert (counts.get("HIGH", 0), counts.get("MEDIUM", 0), counts.get("LOW", 0)) == sizes
    # all scores equal: classes follow the id order
    first = cal.table.orderBy("class_rank").first()
    assert first["session_id"] == "S000000"


@pytest.mark.parametrize("high,medium", [(0.0, 0.3), (-0.1, 0.3), (0.5, 0.5), (0.7, 0.4), (0.2, 0.0)])
def test_invalid_fractions_raise(high, medium):
    with pytest.raises(ValueError):
        RiskFractions(high, medium)


def test_empty_fleet_has_no_classes(spark):
    cal = ordering.risk_classes(_scored(spark, []))
    assert cal.table.count() == 0
    assert cal.n_sessions == 0


def test_positions_match_a_sort_across_partitions(spark):
    rng = random.Random(7)
    scores = [100.0 if rng.random() < 0.5 else round(rng.uniform(0, 100), 3) for _ in range(3000)]
    df = _scored(spark, scores).repartition(13)
    got = {r["session_id"]: r["position"] for r in ordering.positions(df, C.worst_first()).collect()}
    expected = sorted(((s, f"S{i:06d}") for i, s in enumerate(scores)))
    assert got == {sid: i + 1 for i, (_, sid) in enumerate(expected)}


def test_grouped_positions_and_rolling_blocks_match_plain_windows(spark):
    rng = random.Random(3)
    rows = [(g, f"S{rng.randrange(10**6):07d}-{i}", rng.randint(0, 1)) for i in range(2000) for g in (rng.randint(1, 3),)]
    df = spark.createDataFrame(rows, "view_id BIGINT, session_id STRING, had_fail INT").repartition(7)
    indexed = ordering.positions(df, [F.col("session_id").asc()], ("view_id",), name="session_index")
    rolled = fleet.rolling_mean(indexed, "had_fail", "session_index", ("view_id",), 7, "r", block_rows=50)
    w = Window.partitionBy("view_id").orderBy("session_id")
    plain = df.withColumn("i", F.row_number().over(w)).withColumn(
        "r", F.avg(F.col("had_fail").cast("double")).over(w.rowsBetween(-6, 0))
    )
    a = sorted((r["view_id"], r["session_index"], r["session_id"], round(r["r"], 9)) for r in rolled.collect())
    b = sorted((r["view_id"], r["i"], r["session_id"], round(r["r"], 9)) for r in plain.collect())
    assert a == b


def test_null_feature_gives_null_score(spark):
    df = spark.createDataFrame(
        [("S1", 0, None, 0.0, 0.0, 0.0)],
        "session_id STRING, had_fail INT, warning_density DOUBLE, battery_sag_pct DOUBLE, "
        "link_drop_pct DOUBLE, overheat_pct DOUBLE",
    )
    assert scoring.add_reliability_score(df).first()["reliability_score"] is None


def test_id_order_is_code_point_order(spark):
    fleet_rows = [(1, sid, 0, "LOW", 100.0) for sid in ("S101", "S1000", "S11", "S2", "S100", "S3")]
    kept = spark.createDataFrame(fleet_rows, "view_id BIGINT, session_id STRING, had_fail INT, risk_class STRING, reliability_score DOUBLE")
    got = [r["session_id"] for r in fleet.rolling_failure_rate(kept).orderBy("session_index").collect()]
    assert got == ["S100", "S1000", "S101", "S11", "S2", "S3"]
    assert fleet.rolling_failure_rate(kept.limit(5)).count() == 0


def test_views_match_exact_text_and_empty_lists(spark):
    fleet_df = spark.createDataFrame(
        [("S1", "HIGH", 10.0, 1, "overheat", 5), ("S2", "LOW", 90.0, 0, "", None), ("S3", "MEDIUM", 50.0, 1, "link_drop", 7)],
        "session_id STRING, risk_class STRING, reliability_score DOUBLE, had_fail INT, fail_reason STRING, "
        "time_to_first_fail_s BIGINT",
    )
    views = spark.createDataFrame(
        [
            (1, None, None, None, False, None),
            (2, [], None, None, False, None),
            (3, ["high"], None, None, False, None),
            (4, None, None, None, False, [" overheat"]),
            (5, None, 80.0, 20.0, False, None),
            (6, ["HIGH", "MEDIUM", "LOW"], 0.0, 100.0, False, []),
            (7, None, None, None, True, None),
        ],
        "view_id BIGINT, risk_classes ARRAY<STRING>, min_score DOUBLE, max_score DOUBLE, failed_only BOOLEAN, "
        "fail_reasons ARRAY<STRING>",
    )
    kept = fleet.apply_views(fleet_df, views)
    got = {}
    for r in kept.collect():
        got.setdefault(r["view_id"], set()).add(r["session_id"])
    assert got == {1: {"S1", "S2", "S3"}, 6: {"S1", "S2", "S3"}, 7: {"S1", "S3"}}
    kpis = {r["view_id"]: r for r in fleet.fleet_kpis(kept, views).collect()}
    assert (kpis[2]["sessions"], kpis[2]["failures"], kpis[2]["failure_rate"], kpis[2]["mttf_s"], kpis[2]["worst_score"]) == (
        0, 0, 0.0, None, None
    )


def test_constant_feature_correlation_is_null(spark):
    kept = spark.createDataFrame(
        [(1, 1, 0.5, 0.0, 0.0, 0.2), (1, 0, 0.5, 0.1, 0.0, 0.3), (2, 1, 0.5, 0.1, 0.2, 0.3)],
        "view_id BIGINT, had_fail INT, battery_sag_pct DOUBLE, link_drop_pct DOUBLE, overheat_pct DOUBLE, "
        "warning_density DOUBLE",
    )
    got = {(r["view_id"], r["feature"]): r["correlation"] for r in fleet.failure_correlation(kept).collect()}
    assert got[(1, "battery_sag_pct")] is None
    assert got[(1, "link_drop_pct")] == pytest.approx(-1.0)
    assert all(got[(2, f)] is None for f in fleet.FEATURES)


def test_key_violations_count_nan_and_null_as_equal(spark):
    nan = float("nan")
    rows = [
        ("S1", 1, nan, None, "OK"),
        ("S1", 1, nan, None, "OK"),
        ("S1", 2, 1.0, None, "OK"),
        ("S1", 2, 2.0, None, "OK"),
        ("s1", 1, 1.0, None, "OK"),
    ]
    df = spark.createDataFrame(rows, "session_id STRING, t_s BIGINT, voltage_v DOUBLE, temp_c DOUBLE, event STRING")
    got = sorted(tuple(r) for r in quality.key_violations(df).collect())
    assert got == [("S1", 1, 2, 1), ("S1", 2, 2, 2)]


def test_sample_coverage_gaps_and_repeats(spark):
    schema = (
        "session_id STRING, t_s BIGINT, voltage_v DOUBLE, current_a DOUBLE, temp_c DOUBLE, cpu_load_pct DOUBLE, "
        "link_q DOUBLE, event STRING, fail_reason STRING"
    )
    base = (15.0, 5.0, 40.0, 30.0, 0.9, "OK", None)
    seconds = {
        "A": [0, 1, 2, 3],  # full span
        "B": [0, 1, 1, 1, 5, 6, 9],  # two gap runs (2..4, 7..8), two repeated rows
        "C": [7],  # a single sample
        "D": [-3, 3, 3],  # negative start, one long gap
    }
    rows = [(sid, t, *base) for sid, ts in seconds.items() for t in ts]
    got = {r["session_id"]: r.asDict() for r in quality.sample_coverage(spark.createDataFrame(rows, schema)).collect()}

    for sid, ts in seconds.items():
        distinct = sorted(set(ts))
        span = distinct[-1] - distinct[0] + 1
        gaps = sum(1 for a, b in zip(distinct, distinct[1:]) if b - a > 1)
        row = got[sid]
        assert (row["t_min"], row["t_max"], row["span_s"]) == (distinct[0], distinct[-1], span)
        assert row["sampled_seconds"] == len(distinct)
        assert row["missing_seconds"] == span - len(distinct)
        assert row["gap_runs"] == gaps
        assert (row["rows_total"], row["repeated_rows"]) == (len(ts), len(ts) - len(distinct))
        assert row["coverage"] == pytest.approx(len(distinct) / span)


def test_views_give_the_same_rows_however_they_are_spread(spark, data_root):
    from sortie.plans import scoring
    from sortie.sources import tables

    data_dir = f"{data_root}/odd"
    scored = scoring.scored_fleet(spark, data_dir, with_stamps=False)
    views = tables.fleet_views(spark, data_dir)
    whole = fleet.apply_views(scored, views, salt_buckets=1)
    salted = fleet.apply_views(scored, views.hint("merge"), salt_buckets=5)
    cols = ["view_id", "session_id", "risk_class", "reliability_score"]
    assert whole.count() > 0
    assert sorted(whole.select(*cols).collect()) == sorted(salted.select(*cols).collect())


def test_correlation_of_constants_is_null(spark):
    from sortie.operators import fleet
    from sortie.operators.fleet import FEATURES

    rows = [(1, 1, *([0.7 + (i % 7) / 10] * len(FEATURES))) for i in range(99)]
    kept = spark.createDataFrame(rows, ["view_id", "had_fail", *FEATURES]).repartition(2)
    assert [r["correlation"] for r in fleet.failure_correlation(kept).collect()] == [None] * len(FEATURES)
    rows = [(1, i % 2, *([0.7] * len(FEATURES))) for i in range(107)]
    kept = spark.createDataFrame(rows, ["view_id", "had_fail", *FEATURES]).repartition(3)
    assert [r["correlation"] for r in fleet.failure_correlation(kept).collect()] == [None] * len(FEATURES)
