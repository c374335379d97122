"""Fleet reports over saved views of the scored fleet.

A view is a saved filter (classes, score range, failed-only, reasons). The
classes are assigned over the whole fleet first; views only filter. Views are
a small configuration table, so applying them is a broadcast hash join on
``risk_class`` after expanding each view into the classes it keeps; the
other conditions are evaluated on the joined rows. Every report then groups
by ``view_id`` with map-side partial aggregation, and ordered reports use
:func:`sortie.operators.ordering.positions` or a window with a row limit
(which Spark plans as a per-partition top-k before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import HISTOGRAM_BINS, MIN_TREND_SESSIONS, RISK_CLASSES, ROLLING_WINDOW
from sortie.functions import columns as C
from sortie.operators.ordering import positions
from sortie.runtime import broadcast_if_small

FEATURES = ("battery_sag_pct", "link_drop_pct", "overheat_pct", "warning_density")

# Buckets the join of sessions and views on the class is spread over.
VIEW_SALT_BUCKETS = 256


def apply_views(fleet: DataFrame, views: DataFrame, salt_buckets: int = VIEW_SALT_BUCKETS) -> DataFrame:
    """One row per (view, kept session): ``view_id`` plus the fleet's columns.

    A session is kept when: ``risk_classes`` is NULL or contains its class
    (an empty list keeps nothing); ``min_score``/``max_score`` are NULL or
    bound its score inclusively; ``failed_only`` is false or it failed; and
    ``fail_reasons`` is NULL, empty, or contains its reason. Text matches
    exactly, so a lower-case class or a padded reason matches nothing.

    Views are expanded into the classes they keep and joined on the class.
    There are only three, so each session also goes to one of
    ``salt_buckets`` buckets by a hash of its id, and each view to all of
    them. Spark broadcasts the views while they are small; otherwise the
    buckets spread the join over many tasks.
    """
    classes = F.when(F.col("risk_classes").isNull(), F.array(*[F.lit(c) for c in RISK_CLASSES])).otherwise(
        F.col("risk_classes")
    )
    view_classes = (
        views.select(
            "view_id",
            F.col("min_score").alias("_min"),
            F.col("max_score").alias("_max"),
            F.coalesce(F.col("failed_only"), F.lit(False)).alias("_failed_only"),
            F.col("fail_reasons").alias("_reasons"),
            F.explode(classes).alias("risk_class"),
        )
        .where(F.col("risk_class").isNotNull())
        .dropDuplicates(["view_id", "risk_class"])
    )
    salted_views = view_classes.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salted_fleet = fleet.withColumn("_salt", F.pmod(F.xxhash64("session_id"), F.lit(salt_buckets)).cast("int"))
    joined = salted_fleet.join(salted_views, ["risk_class", "_salt"], "inner").drop("_salt")
    score = F.col("reliability_score")
    keep = (
        (F.col("_min").isNull() | (score >= F.col("_min")))
        & (F.col("_max").isNull() | (score <= F.col("_max")))
        & (~F.col("_failed_only") | (F.col("had_fail") == 1))
        & (
            F.col("_reasons").isNull()
            | (F.size("_reasons") == 0)
            | F.coalesce(F.array_contains("_reasons", F.col("fail_reason")), F.lit(False))
        )
    )
    return joined.where(keep).select("view_id", *fleet.columns)


def filter_facets(fleet: DataFrame) -> DataFrame:
    """Filter options from the unfiltered fleet: classes, reasons and score bounds.

    The distinct sets are built with partial aggregation, so each task only
    holds the few distinct class and reason values it has seen.
    """
    reason = F.when(F.trim("fail_reason") != "", F.col("fail_reason"))
    return fleet.agg(
        F.array_sort(F.collect_set("risk_class")).alias("risk_classes"),
        F.array_sort(F.collect_set(reason)).alias("fail_reasons"),
        F.min("reliability_score").alias("min_score"),
        F.max("reliability_score").alias("max_score"),
    )


def fleet_kpis(kept: DataFrame, views: DataFrame) -> DataFrame:
    """Sessions, failures, failure rate, MTTF and worst score per view (all views)."""
    failed = F.col("had_fail") == 1
    agg = kept.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(failed).alias("_f"),
        F.avg(F.when(failed, F.col("time_to_first_fail_s"))).alias("mttf_s"),
        F.min("reliability_score").alias("worst_score"),
    )
    out = views.select("view_id").join(agg, "view_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("_f"), F.lit(0)).cast("bigint")
    return out.select(
        "view_id",
        n.alias("sessions"),
        f.alias("failures"),
        F.coalesce(C.safe_ratio(f, n), F.lit(0.0)).alias("failure_rate"),
        "mttf_s",
        "worst_score",
    )


def risk_distribution(kept: DataFrame) -> DataFrame:
    return kept.groupBy("view_id", "risk_class").agg(F.count(F.lit(1)).alias("sessions"))


def _reason_population(kept: DataFrame) -> DataFrame:
    """Failed kept sessions that carry a reason (neither NULL nor empty)."""
    return kept.where(
        (F.col("had_fail") == 1) & F.col("fail_reason").isNotNull() & (F.col("fail_reason") != "")
    )


def failure_reason_share(kept: DataFrame) -> DataFrame:
    """Each reason's share of the failed sessions with a reason, per view."""
    counts = _reason_population(kept).groupBy("view_id", "fail_reason").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("view_id"))
    share = F.col("sessions").cast("double") / total
    return counts.select("view_id", "fail_reason", "sessions", share.alias("share"), (share * 100.0).alias("share_pct"))


def reason_by_risk_class(fleet: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Root-cause mix inside each risk class of a scored fleet, optionally per ``keys``.

    One row per (keys, class, reason) over the failed sessions, blank reasons
    included as ``""``: failures, their share of the class's failures, mean
    time to first failure and the worst score. The result is tiny (keys
    times classes times reasons), so the share window runs over
    already-combined rows.
    """
    failed = fleet.where(F.col("had_fail") == 1)
    counts = failed.groupBy(*keys, "risk_class", "fail_reason").agg(
        F.count(F.lit(1)).alias("failures"),
        F.avg("time_to_first_fail_s").alias("mttf_s"),
        F.min("reliability_score").alias("worst_score"),
    )
    share = F.col("failures").cast("double") / F.sum("failures").over(Window.partitionBy(*keys, "risk_class"))
    return counts.select(
        *keys, "risk_class", "fail_reason", "failures", share.alias("share"), "mttf_s", "worst_score"
    )


def median_ttf_by_reason(kept: DataFrame) -> DataFrame:
    """Exact median time to first failure per (view, reason).

    Values are first counted per distinct time, so the ordered pass runs over
    a histogram whose size is the number of distinct times, not sessions.
    The two middle positions of ``m`` values are ``(m + 1) / 2`` and
    ``m / 2 + 1`` (integer division); the median is their mean.
    """
    hist = (
        _reason_population(kept)
        .groupBy("view_id", "fail_reason", "time_to_first_fail_s")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grp = Window.partitionBy("view_id", "fail_reason")
    run = grp.orderBy("time_to_first_fail_s").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_cum", F.sum("_c").over(run)).withColumn("_m", F.sum("_c").over(grp))
    lo = F.floor((F.col("_m") + 1) / 2)
    hi = F.floor(F.col("_m") / 2) + 1

    def covers(p):
        return (F.col("_cum") - F.col("_c") < p) & (p <= F.col("_cum"))

    t = F.col("time_to_first_fail_s")
    return h.groupBy("view_id", "fail_reason").agg(
        F.max("_m").cast("bigint").alias("sessions"),
        ((F.min(F.when(covers(lo), t)) + F.min(F.when(covers(hi), t))) / 2.0).alias("median_ttf_s"),
    )


def approx_median_ttf_by_reason(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median time to first failure per (view, reason) from a quantile sketch."""
    return (
        _reason_population(kept)
        .groupBy("view_id", "fail_reason")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx("time_to_first_fail_s", 0.5, accuracy).cast("double").alias("median_ttf_s"),
        )
    )


def failure_correlation(kept: DataFrame) -> DataFrame:
    """Pearson r of each feature with ``had_fail``, per view with kept sessions.

    Computed from co-moments (``regr_sxy`` over ``sqrt(regr_sxx * regr_syy)``),
    and NULL when either variable is constant.
    """
    y = F.col("had_fail").cast("double")
    aggs = []
    for f in FEATURES:
        x = F.col(f)
        # Merged partial moments of a constant can end just above zero, so constants are told by their bounds.
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        aggs.append(F.when(varies, r).alias(f))
    wide = kept.groupBy("view_id").agg(*aggs)
    return wide.unpivot("view_id", list(FEATURES), "feature", "correlation")


def score_histogram(kept: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width score bins between each view's lowest and highest score.

    ``bin = min(bins - 1, floor((x - lo) * bins / (hi - lo)))``; every score is
    in bin 0 when ``hi = lo``. Only non-empty bins are returned.
    """
    bounds = kept.groupBy("view_id").agg(F.min("reliability_score").alias("_lo"), F.max("reliability_score").alias("_hi"))
    x, lo, hi = F.col("reliability_score"), F.col("_lo"), F.col("_hi")
    b = (
        F.when(hi == lo, F.lit(0))
        .otherwise(F.least(F.lit(bins - 1), F.floor((x - lo) * F.lit(float(bins)) / (hi - lo))))
        .cast("int")
    )
    binned = kept.join(broadcast_if_small(bounds), "view_id").select("view_id", b.alias("bin"), "_lo", "_hi")
    counts = binned.groupBy("view_id", "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("sessions"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.select(
        "view_id",
        "bin",
        (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        "sessions",
    )


def rolling_mean(
    df: DataFrame,
    value: str,
    index: str,
    group_cols: tuple[str, ...],
    window: int = ROLLING_WINDOW,
    out: str = "rolling_mean",
    block_rows: int = 65_536,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``window - 1`` rows before it.

    ``index`` must be a contiguous 1-based position within ``group_cols``.
    Rows are cut into blocks of ``block_rows`` positions; each block also
    receives a copy of the last ``window - 1`` rows of the block before it,
    so every frame is complete inside one block and the frames run in
    parallel instead of one task per group.
    """
    if block_rows < window:
        raise ValueError("block_rows must be at least the window length")
    pos0 = F.col(index) - 1
    blk = F.floor(pos0 / block_rows)
    own = df.withColumn("_blk", blk).withColumn("_copy", F.lit(False))
    copies = (
        df.where(F.pmod(pos0, F.lit(block_rows)) >= block_rows - (window - 1))
        .withColumn("_blk", blk + 1)
        .withColumn("_copy", F.lit(True))
    )
    frame = Window.partitionBy(*group_cols, "_blk").orderBy(index).rowsBetween(-(window - 1), 0)
    return (
        own.unionByName(copies)
        .withColumn(out, F.avg(F.col(value).cast("double")).over(frame))
        .where(~F.col("_copy"))
        .drop("_blk", "_copy")
    )


def rolling_failure_rate(kept: DataFrame, window: int = ROLLING_WINDOW, min_sessions: int = MIN_TREND_SESSIONS) -> DataFrame:
    """Rolling failure rate over consecutive sessions in id order, per view.

    Only views keeping at least ``min_sessions`` sessions get rows.
    """
    sizes = kept.groupBy("view_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_sessions)
    eligible = kept.select("view_id", "session_id", "had_fail").join(broadcast_if_small(sizes.select("view_id")), "view_id", "left_semi")
    indexed = positions(eligible, [F.col("session_id").asc()], ("view_id",), name="session_index")
    rolled = rolling_mean(indexed, "had_fail", "session_index", ("view_id",), window, out="rolling_fail_rate")
    return rolled.select("view_id", "session_index", "session_id", "had_fail", "rolling_fail_rate")


def session_ranking(kept: DataFrame) -> DataFrame:
    """Worst-first position of every kept session within its view."""
    ranked = positions(kept.select("view_id", "session_id", "reliability_score"), C.worst_first(), ("view_id",))
    return ranked.select("view_id", "position", "session_id")


def view_worst_sessions(kept: DataFrame, n: int) -> DataFrame:
    """The first ``n`` kept sessions per view in worst-first order, with ``worst_rank``."""
    w = Window.partitionBy("view_id").orderBy(*C.worst_first())
    return kept.withColumn("worst_rank", F.row_number().over(w)).where(F.col("worst_rank") <= n)
