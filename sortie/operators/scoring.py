"""Reliability score and its breakdown into weighted penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import DEFAULT_WEIGHTS, Weights
from sortie.functions import columns as C


def add_reliability_score(metrics: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Add ``reliability_score``: 100 minus the weighted penalties, clipped to [0, 100].

    The penalty can exceed 100 (giving 0). A NULL feature gives a NULL score,
    never a clipped 100.
    """
    return metrics.withColumn("reliability_score", C.reliability_score(weights))


def score_penalties(metrics: DataFrame, weights: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each session's five weighted penalties, their total and the clipped score."""
    pens = C.penalties(weights)
    total = C.total_penalty(weights)
    return metrics.select(
        "session_id",
        *[v.alias(k) for k, v in pens.items()],
        total.alias("total_penalty"),
        C.clip_score(F.lit(100.0) - total).alias("reliability_score"),
    )
