"""Parameters of the reliability model, defined once.

The defaults are the published thresholds and weights of the scoring model;
every operator takes these objects as arguments so a team can rescore with
other values without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Strict sensor limits: a reading beyond one is a degradation sample."""

    battery_sag_v: float = 13.2  # voltage_v below this is a battery sag
    link_drop_q: float = 0.45  # link_q below this is a link drop
    overheat_c: float = 85.0  # temp_c above this is overheating


@dataclass(frozen=True)
class Weights:
    """Penalty weights of the 0..100 reliability score."""

    fail: float = 60.0
    warn: float = 40.0
    battery: float = 20.0
    link: float = 15.0
    temp: float = 15.0


@dataclass(frozen=True)
class RiskFractions:
    """Share of the fleet put in the HIGH and MEDIUM risk classes."""

    high: float = 0.20
    medium: float = 0.30

    def __post_init__(self) -> None:
        if not (self.high > 0 and self.medium > 0 and self.high + self.medium < 1):
            raise ValueError(
                "risk fractions must both be positive and sum to less than 1, "
                f"got high={self.high}, medium={self.medium}"
            )

    def class_sizes(self, n: int) -> tuple[int, int]:
        """HIGH and MEDIUM class sizes for a fleet of ``n`` sessions.

        Python's ``round`` rounds halves to even, which is the rule the class
        sizes follow (15 sessions give 3 HIGH and 4 MEDIUM).
        """
        return max(1, round(n * self.high)), max(1, round(n * self.medium))


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_WEIGHTS = Weights()
DEFAULT_FRACTIONS = RiskFractions()

# Event labels written by the devices.
EVENT_OK = "OK"
EVENT_FAIL = "FAIL"
WARN_PREFIX = "WARN"
WARN_TEMP = "WARN_TEMP"
WARN_LINK = "WARN_LINK"
WARN_BATTERY = "WARN_BATTERY"

# Risk classes, worst first.
RISK_CLASSES = ("HIGH", "MEDIUM", "LOW")

# Failure reasons the devices report.
FAIL_REASONS = ("battery_sag", "link_drop", "overheat", "sensor_glitch", "unknown")

# Drill-down and report defaults.
FOCUS_SPAN_S = 60
FOCUS_SPAN_MIN_S = 10
FOCUS_SPAN_MAX_S = 400
ROLLING_WINDOW = 7
MIN_TREND_SESSIONS = 6
HISTOGRAM_BINS = 25
WORST_N_SUMMARY = 10
WORST_N_VIEW = 30

# Telemetry columns in file order.
TELEMETRY_COLUMNS = (
    "session_id",
    "t_s",
    "voltage_v",
    "current_a",
    "temp_c",
    "cpu_load_pct",
    "link_q",
    "event",
    "fail_reason",
)
SENSOR_COLUMNS = ("voltage_v", "current_a", "temp_c", "cpu_load_pct", "link_q")

# Columns of the reviewer's drill-down table and of window exports.
IMPORTANT_COLUMNS = (
    "t_s",
    "event",
    "voltage_v",
    "temp_c",
    "link_q",
    "cpu_load_pct",
    "current_a",
    "fail_reason",
)

# Options of every CSV the jobs write: a header line, text kept exactly as it is (Spark's CSV
# writer trims leading and trailing blanks unless told not to), empty text written as "" and
# NULL as nothing, so a reader can tell them apart.
CSV_WRITE_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""',
}
