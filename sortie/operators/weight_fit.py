"""Learn from the fleet how strongly early degradation goes with failing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import DEFAULT_THRESHOLDS, Thresholds
from sortie.functions import columns as C
from sortie.operators.labels import join_per_session
from sortie.operators.sessions import FEATURE_COLUMNS
from sortie.runtime import reliable_checkpoint

# Weight of the squared feature weights in the loss.
PENALTY = 0.001
# How far the loss may be above the least possible one.
TOLERANCE = 1e-8


def early_features(telemetry: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per session: ``had_fail`` and the four features over the samples before its first failure.

    A session that fails at once has no such samples and zero features.
    """
    failures = telemetry.where(C.is_fail()).groupBy("session_id").agg(F.min("t_s").alias("_fail_t"))
    early = F.coalesce(F.col("t_s") < F.col("_fail_t"), F.lit(True))
    flags = (C.is_warn(), C.battery_sag(thresholds), C.link_drop(thresholds), C.overheat(thresholds))
    share = lambda flag: F.coalesce(C.safe_ratio(F.count_if(early & flag), F.count_if(early)), F.lit(0.0))
    return join_per_session(telemetry, failures).groupBy("session_id").agg(
        F.max(F.col("_fail_t").isNotNull().cast("int")).alias("had_fail"),
        *[share(flag).alias(name) for name, flag in zip(FEATURE_COLUMNS, flags)],
    )


def _measure(features: DataFrame, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, its gradient and its second derivatives at some weights, in one aggregate over all sessions."""
    x = [F.lit(1.0), *[F.col(c) for c in FEATURE_COLUMNS]]
    margin = sum((F.lit(float(w)) * c for w, c in zip(weights[1:], x[1:])), F.lit(float(weights[0])))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    # ln(1 + exp(z)) of the margin towards the wrong side, in a form that can't overflow.
    wrong = F.when(F.col("had_fail") == 1, -F.col("margin")).otherwise(F.col("margin"))
    loss = F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))
    n = len(x)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    row = features.withColumn("margin", margin).agg(
        F.avg(loss), *[F.avg((p - F.col("had_fail")) * c) for c in x], *[F.avg(p * (1 - p) * x[i] * x[j]) for i, j in pairs]
    ).first()
    shrink = np.array([0.0] + [2 * penalty] * (n - 1))
    curve = np.diag(shrink)
    for (i, j), value in zip(pairs, row[n + 1:]):
        curve[i, j] += value
        if i != j:
            curve[j, i] += value
    return row[0] + penalty * float(weights[1:] @ weights[1:]), np.array(row[1:n + 1]) + shrink * weights, curve


def fit_penalty_weights(features: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Logistic regression of ``had_fail`` on the four features: one row per term, with the loss.

    The loss is the mean log loss plus ``penalty`` times the sum of squared
    feature weights. Newton's method finds its least value in a few steps,
    each one aggregate over the sessions. Weights and loss are NULL when all
    sessions failed or none did, since no finite weights fit best then.
    """
    rows = reliable_checkpoint(features)
    terms = ("intercept", *FEATURE_COLUMNS)
    schema = "term STRING, weight DOUBLE, loss DOUBLE"
    if rows.select("had_fail").distinct().count() < 2:
        return features.sparkSession.createDataFrame([(t, None, None) for t in terms], schema)
    weights = np.zeros(len(terms))
    loss, slope, curve = _measure(rows, weights, penalty)
    while True:
        step = np.linalg.lstsq(curve, slope, rcond=None)[0]
        if slope @ step < TOLERANCE:
            break
        size = 1.0
        while (tried := _measure(rows, weights - size * step, penalty))[0] > loss - 1e-4 * size * (slope @ step):
            size /= 2
        weights = weights - size * step
        loss, slope, curve = tried
    return features.sparkSession.createDataFrame([(t, float(w), float(loss)) for t, w in zip(terms, weights)], schema)
