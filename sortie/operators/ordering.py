"""Exact positions in a total order, risk classes and class boundaries.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task. :func:`positions` instead range-partitions the rows on the sort
key, stores the sorted partitions as a reliable checkpoint (range boundaries
are sampled, so a recomputation could move them), counts rows per partition,
and adds each partition's running offset to the row's place inside its
partition. Only one row per partition (and group) ever leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import DEFAULT_FRACTIONS, RISK_CLASSES, RiskFractions
from sortie.functions import columns as C
from sortie.operators import selection
from sortie.runtime import broadcast_if_small, reliable_checkpoint


def positions(
    df: DataFrame,
    order: list[Column],
    group_cols: tuple[str, ...] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the exact 1-based place of each row in ``order`` within ``group_cols``.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic. The result is backed by a checkpoint in
    the session's shared checkpoint folder.
    """
    sort_cols = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    staged = (
        df.orderBy(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    staged = reliable_checkpoint(staged)
    counts = staged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in group_cols], "_before", "_first"
    )
    offsets = broadcast_if_small(offsets)
    cond = [staged["_pid"] == offsets["_opid"]] + [staged[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols]
    joined = staged.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    pos = (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint")
    return joined.select(*df.columns, pos.alias(name))


def running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add, for every name in ``sums``, the sum of its column over all rows up to and including this one.

    Rows are summed per sorted partition, and each partition starts from the
    total of those before it; only these totals meet in one task. Ties in
    ``order`` are not allowed. The result is backed by a checkpoint.
    """
    staged = reliable_checkpoint(df.withColumns({f"_v_{n}": c for n, c in sums.items()}).orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_tpid").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy(F.col("_pid").alias("_tpid")).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    totals = broadcast_if_small(totals.select("_tpid", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_b_{n}") for n in sums]))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = staged.join(totals, staged["_pid"] == totals["_tpid"])
    return joined.select(*df.columns, *[(F.col(f"_b_{n}") + F.sum(f"_v_{n}").over(inside)).alias(n) for n in sums])


@dataclass(frozen=True)
class RiskCalibration:
    """Risk classes of a fleet with the sizes and boundary scores behind them."""

    table: DataFrame  # input columns + risk_class, both thresholds, and class_rank where it was asked for
    n_sessions: int
    n_high: int
    n_medium: int
    threshold_high: float | None
    threshold_medium: float | None


def risk_classes(
    scored: DataFrame,
    fractions: RiskFractions = DEFAULT_FRACTIONS,
    score: str = "reliability_score",
) -> RiskCalibration:
    """Rank sessions worst first and cut them into HIGH, MEDIUM and LOW by size.

    The first ``n_high`` ranks are HIGH and the next ``n_medium`` MEDIUM, with
    ``n_high = max(1, round(high * n))`` and ``n_medium = max(1, round(medium * n))``
    rounding halves to even. Classes come from ranks, never from the
    threshold scores, so equal scores may fall in different classes. The two
    thresholds are the scores at ranks ``n_high`` and ``min(n_high + n_medium, n)``.
    """
    if not isinstance(fractions, RiskFractions):
        raise TypeError("fractions must be a RiskFractions")
    ranked = positions(scored, C.worst_first(score), name="class_rank")
    n = ranked.count()
    n_high, n_med = fractions.class_sizes(n)
    k2 = min(n_high + n_med, n)
    found = {
        r["class_rank"]: r[score]
        for r in ranked.where(F.col("class_rank").isin(n_high, k2)).select("class_rank", score).collect()
    }
    thr_high, thr_med = found.get(n_high), found.get(k2)
    rank = F.col("class_rank")
    table = ranked.select(
        *scored.columns,
        "class_rank",
        F.when(rank <= n_high, F.lit(RISK_CLASSES[0]))
        .when(rank <= n_high + n_med, F.lit(RISK_CLASSES[1]))
        .otherwise(F.lit(RISK_CLASSES[2]))
        .alias("risk_class"),
        F.lit(thr_high).cast("double").alias("risk_threshold_high"),
        F.lit(thr_med).cast("double").alias("risk_threshold_medium"),
    )
    return RiskCalibration(table, n, n_high if n else 0, n_med if n else 0, thr_high, thr_med)


def class_sessions(
    scored: DataFrame,
    fractions: RiskFractions = DEFAULT_FRACTIONS,
    score: str = "reliability_score",
    key: str = "session_id",
) -> RiskCalibration:
    """The classes of :func:`risk_classes` without anyone's rank, and without sorting the fleet.

    The last HIGH and the last MEDIUM session are selected exactly; every
    session is then classed by comparing it with these two. ``scored`` is
    read several times, so it should be a stored table.
    """
    if not isinstance(fractions, RiskFractions):
        raise TypeError("fractions must be a RiskFractions")

    def places(n: int) -> tuple[int, int]:
        n_high, n_medium = fractions.class_sizes(n)
        return n_high, min(n_high + n_medium, n)

    n, found = selection.select_places(scored, places, score, key)
    n_high, n_medium = fractions.class_sizes(n) if n else (0, 0)
    high, medium = found or [selection.Boundary(None, None, None)] * 2
    table = scored.select(
        *scored.columns,
        F.when(high.reached(score, key), F.lit(RISK_CLASSES[0]))
        .when(medium.reached(score, key), F.lit(RISK_CLASSES[1]))
        .otherwise(F.lit(RISK_CLASSES[2]))
        .alias("risk_class"),
        F.lit(high.score).cast("double").alias("risk_threshold_high"),
        F.lit(medium.score).cast("double").alias("risk_threshold_medium"),
    )
    return RiskCalibration(table, n, n_high, n_medium, high.score, medium.score)


def approx_risk_thresholds(
    scored: DataFrame,
    fractions: RiskFractions = DEFAULT_FRACTIONS,
    score: str = "reliability_score",
    accuracy: int = 10_000,
) -> DataFrame:
    """Class boundary scores from a quantile sketch, without a global sort.

    ``n`` is exact; each boundary is the approximate quantile at the exact
    boundary rank over ``n``, so its rank error is about ``n / accuracy``.
    ``scored`` should be materialised (it is read twice).
    """
    n = scored.count()
    if n == 0:
        return scored.sparkSession.createDataFrame(
            [], "n_sessions BIGINT, risk_threshold_high DOUBLE, risk_threshold_medium DOUBLE"
        )
    n_high, n_med = fractions.class_sizes(n)
    k1, k2 = n_high, min(n_high + n_med, n)
    q = F.percentile_approx(F.col(score), [k1 / n, k2 / n], accuracy)
    return scored.agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q")).select(
        "n_sessions",
        F.col("_q")[0].alias("risk_threshold_high"),
        F.col("_q")[1].alias("risk_threshold_medium"),
    )
