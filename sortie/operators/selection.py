"""Exact selection of single sessions from the worst-first order, without sorting the fleet.

The session at a given place is narrowed in on with counted histograms: first over equal-width score
ranges, then, among equal scores, over the next bytes of the ids. Every round counts what lies in a
range and goes on with the one range that holds the place. Only the histogram, whose size is bounded,
reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.functions import columns as C

BINS = 4096  # score ranges of one round
FEW = 1000  # sessions that are ordered at once


@dataclass(frozen=True)
class Boundary:
    """A session in the worst-first order: its rounded score, id and exact score."""

    rounded: float | None
    key: str | None
    score: float | None

    def reached(self, score: str, key: str) -> Column:
        """Whether a session comes no later than this one; missing values come last."""
        rounded = F.round(F.col(score), 9)
        tied = F.lit(True) if self.key is None else F.coalesce(F.col(key) <= F.lit(self.key), F.lit(False))
        if self.rounded is None:
            return rounded.isNotNull() | tied
        return F.coalesce((rounded < self.rounded) | ((rounded == self.rounded) & tied), F.lit(False))


def _score_bin(low: float, high: float) -> Column:
    return F.floor((F.col("_r") - low) / max((high - low) / BINS, 5e-324)).alias("bin")


def _id_bin(low: str, high: str) -> Column:
    """The two bytes after those that all ids between ``low`` and ``high`` share."""
    a, b = low.encode(), high.encode()
    shared = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return F.substring(F.encode(F.col("_k"), "utf-8"), shared + 1, 2).alias("bin")


def _histogram(rows: DataFrame, value: str, bin_: Column) -> list:
    """(count, least, greatest) of every bin in ascending order; missing values come last."""
    counted = rows.groupBy(bin_).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()
    return sorted(counted, key=lambda r: (r["bin"] is None, r["bin"] or type(r["bin"])()))


def select_places(scored: DataFrame, places, score: str = "reliability_score", key: str = "session_id") -> tuple[int, list[Boundary]]:
    """The number of sessions, and the sessions at the 1-based places that ``places(n)`` names.

    ``scored`` is read once per round and place, so it should be a stored table.
    """
    rows = scored.select(F.round(F.col(score), 9).alias("_r"), F.col(key).alias("_k"), F.col(score).alias("_s"))
    bounds = rows.agg(F.min("_r"), F.max("_r")).first()
    first = _histogram(rows, "_r", _score_bin(*(b or 0.0 for b in bounds)))
    n = sum(r["n"] for r in first)
    return n, [_select(rows, place, first) for place in (places(n) if n else [])]


def _select(rows: DataFrame, place: int, bins: list) -> Boundary:
    value = "_r"
    while True:
        for found in bins:
            if place <= found["n"]:
                break
            place -= found["n"]
        low, high, size = found["low"], found["high"], found["n"]
        rows = rows.where(F.col(value).isNull() if low is None else F.col(value).between(low, high))
        if value == "_k" and low == high:  # repeats of one session
            return Boundary(*rows.first())
        if size <= FEW:
            return Boundary(*rows.orderBy(F.asc_nulls_last("_r"), F.asc_nulls_last("_k")).limit(place).collect()[-1])
        if value == "_r" and low != high:
            bins = _histogram(rows, "_r", _score_bin(low, high))
            continue
        if value == "_r":  # all scores are equal from here on
            value = "_k"
            low, high = rows.agg(F.min("_k"), F.max("_k")).first()
        bins = _histogram(rows, "_k", _id_bin(low, high))


def worst_rows(scored: DataFrame, n: int) -> DataFrame:
    """The first ``n`` sessions in worst-first order."""
    return scored.orderBy(*C.worst_first()).limit(n)
