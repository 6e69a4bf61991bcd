"""Anomaly scoring based on the ratio of an amount to the user's average."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NORMAL = "normal"
MEDIUM = "medium"
HIGH = "high"


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores (inclusive) for medium and high severity."""

    medium: float = 2.0
    high: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.medium <= self.high:
            raise ValueError("thresholds must satisfy 0 < medium <= high")


DEFAULT_THRESHOLDS = Thresholds()


def score(amount: Column, average: Column) -> Column:
    """Return `amount / average`. A zero average is treated as 1, and a null average returns null."""
    return amount / F.when(average == 0, 1.0).otherwise(average)


def severity(
    anomaly_score: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Map an anomaly score to a severity level. Null scores map to normal."""
    return (
        F.when(anomaly_score >= thresholds.high, HIGH)
        .when(anomaly_score >= thresholds.medium, MEDIUM)
        .otherwise(NORMAL)
    )


def is_flagged() -> Column:
    """Return whether a scored leg has medium or high severity."""
    return F.col("severity") != NORMAL
