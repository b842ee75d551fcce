"""Recency, frequency and value (RFV) scoring and customer segmentation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Segment(NamedTuple):
    """A customer segment with its minimum RFV score and suggested marketing action."""

    name: str
    min_score: int
    action: str


# The five segments, in descending score order.
VIP = Segment("Clientes VIP", 13, "Fidelizar, upgrades, benefícios exclusivos")
ENGAGED = Segment("Engajados", 10, "Incentivar frequência e aumentar ticket")
AT_RISK = Segment("Em risco", 7, "Campanhas de reativação direcionadas")
DORMANT = Segment("Adormecidos", 4, "Ofertas de retorno / cashback")
INACTIVE = Segment("Inativos", 3, "Reaquisição e campanhas de volta")

# Default reference date for recency; jobs can override it.
AS_OF = date(2024, 2, 1)


def _build_case_when(cases: Sequence[tuple[Column, object]], default: object) -> Column:
    expr = F.when(*cases[0])
    for case in cases[1:]:
        expr = expr.when(*case)
    return expr.otherwise(default)


def _score_band(conditions: Sequence[Column]) -> Column:
    return _build_case_when(list(zip(conditions, range(len(conditions) + 1, 1, -1))), 1)


@dataclass(frozen=True)
class RfvRules:
    """RFV scoring rules. Each metric lists the thresholds for scores 5, 4, 3 and 2; anything else scores 1."""

    as_of: date = AS_OF
    max_recency_days: Sequence[int] = (30, 60, 120, 240)
    min_frequency: Sequence[int] = (10, 6, 3, 1)
    min_value: Sequence[int | Decimal] = (1000, 500, 200, 50)
    segments: Sequence[Segment] = (VIP, ENGAGED, AT_RISK, DORMANT, INACTIVE)

    def __post_init__(self) -> None:
        thresholds_by_field = {
            "max_recency_days": [-days for days in self.max_recency_days],
            "min_frequency": list(self.min_frequency),
            "min_value": list(self.min_value),
            "segments": [segment.min_score for segment in self.segments],
        }
        for name, thresholds in thresholds_by_field.items():
            if not thresholds or thresholds != sorted(thresholds, reverse=True):
                raise ValueError(
                    f"{name} must be listed from the best score to the worst."
                )

    def recency_days(self, last_purchase: Column) -> Column:
        """Return the days since the last purchase: negative if it is after ``as_of``, null if there is none."""
        return F.datediff(F.lit(self.as_of), last_purchase)

    def recency_score(self, days: Column) -> Column:
        return _score_band([days <= threshold for threshold in self.max_recency_days])

    def frequency_score(self, count: Column) -> Column:
        return _score_band([count >= threshold for threshold in self.min_frequency])

    def value_score(self, value: Column) -> Column:
        return _score_band(
            [value >= Decimal(str(threshold)) for threshold in self.min_value]
        )

    def rfv_score(self, days: Column, count: Column, value: Column) -> Column:
        """Return the sum of the recency, frequency and value scores."""
        return (
            self.recency_score(days)
            + self.frequency_score(count)
            + self.value_score(value)
        )

    def segment(self, rfv_score: Column) -> Column:
        """Return the name of the highest segment the score qualifies for, defaulting to the lowest."""
        cases = [
            (rfv_score >= segment.min_score, segment.name) for segment in self.segments
        ]
        return _build_case_when(cases, self.segments[-1].name)

    def action(self, segment_name: Column) -> Column:
        """Return the suggested marketing action for a segment."""
        return _build_case_when(
            [(segment_name == s.name, s.action) for s in self.segments], None
        )


DEFAULT_RULES = RfvRules()
