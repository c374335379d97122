"""Column expressions shared by the operators.

All of them are Spark built-ins, so they stay inside whole-stage codegen.
Readings are doubles that may hold NaN; Spark orders NaN above every number
(``NaN > 85`` is true), so every breach test first turns NaN into NULL and a
missing reading never counts as a breach.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortie.config import (
    DEFAULT_THRESHOLDS,
    DEFAULT_WEIGHTS,
    EVENT_FAIL,
    EVENT_OK,
    WARN_BATTERY,
    WARN_LINK,
    WARN_PREFIX,
    WARN_TEMP,
    Thresholds,
    Weights,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading(c: str | Column) -> Column:
    """The reading with NaN turned into NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def below(c: str | Column, limit: float) -> Column:
    """Strictly below ``limit``; false for NULL and NaN."""
    return F.coalesce(reading(c) < F.lit(limit), F.lit(False))


def above(c: str | Column, limit: float) -> Column:
    """Strictly above ``limit``; false for NULL and NaN."""
    return F.coalesce(reading(c) > F.lit(limit), F.lit(False))


def battery_sag(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return below("voltage_v", th.battery_sag_v)


def link_drop(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return below("link_q", th.link_drop_q)


def overheat(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return above("temp_c", th.overheat_c)


def is_fail(event: str | Column = "event") -> Column:
    """Event is exactly ``FAIL``: case and blanks matter, NULL is not a failure."""
    return F.coalesce(_col(event) == F.lit(EVENT_FAIL), F.lit(False))


def is_warn(event: str | Column = "event") -> Column:
    """Event starts with ``WARN``, case-sensitive and untrimmed."""
    return F.coalesce(_col(event).startswith(WARN_PREFIX), F.lit(False))


def is_ok(event: str | Column = "event") -> Column:
    """Event is exactly ``OK``; NULL, ``ok`` and `` OK`` are not."""
    return F.coalesce(_col(event) == F.lit(EVENT_OK), F.lit(False))


def event_bucket(event: str | Column = "event") -> Column:
    """Display bucket: FAIL, WARN, or OK for everything else (NULL and unknown labels)."""
    return (
        F.when(is_fail(event), F.lit("FAIL"))
        .when(is_warn(event), F.lit("WARN"))
        .otherwise(F.lit("OK"))
    )


def sensor_label(th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Warning label from the sensors: temperature first, then link, then battery."""
    return (
        F.when(overheat(th), F.lit(WARN_TEMP))
        .when(link_drop(th), F.lit(WARN_LINK))
        .when(battery_sag(th), F.lit(WARN_BATTERY))
        .otherwise(F.lit(EVENT_OK))
    )


def penalties(w: Weights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """The five weighted penalties of the score, by output column name."""
    return {
        "fail_penalty": F.lit(w.fail) * F.col("had_fail").cast("double"),
        "warn_penalty": F.lit(w.warn) * F.col("warning_density"),
        "battery_penalty": F.lit(w.battery) * F.col("battery_sag_pct"),
        "link_penalty": F.lit(w.link) * F.col("link_drop_pct"),
        "temp_penalty": F.lit(w.temp) * F.col("overheat_pct"),
    }


def total_penalty(w: Weights = DEFAULT_WEIGHTS) -> Column:
    """Sum of the penalties, added left to right in the model's order."""
    p = list(penalties(w).values())
    total = p[0]
    for term in p[1:]:
        total = total + term
    return total


def clip_score(raw: Column) -> Column:
    """Clip into [0, 100]; a NULL score stays NULL instead of clipping to 100."""
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    )


def reliability_score(w: Weights = DEFAULT_WEIGHTS) -> Column:
    return clip_score(F.lit(100.0) - total_penalty(w))


def worst_first(score: str = "reliability_score", key: str = "session_id") -> list[Column]:
    """Worst-first order: ascending score rounded to 9 places, then id in code-point order."""
    return [F.round(F.col(score), 9).asc_nulls_last(), F.col(key).asc_nulls_last()]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))
