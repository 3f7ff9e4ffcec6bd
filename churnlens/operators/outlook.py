"""How soon a customer leaves, given the months they have already stayed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.operators.survival import MAX_DURATIONS, BaselineCurve


def monthly_hazard(curve: BaselineCurve) -> list[float]:
    """Cumulative baseline hazard at every month from 0 to the last observed one."""
    last = max(curve.durations, default=-1)
    if last > MAX_DURATIONS:
        raise ValueError(f"a duration of {last} months is beyond {MAX_DURATIONS}")
    known = dict(zip(curve.durations, curve.cum_hazard, strict=True))
    hazard, steps = max((h for t, h in known.items() if t < 0), default=0.0), []
    for month in range(last + 1):
        hazard = known.get(month, hazard)
        steps.append(hazard)
    return steps


def leave_probability(curve: BaselineCurve, risk: Column, stayed: Column, months: Column) -> Column:
    """Chance to leave within ``months`` more, having stayed ``stayed``; null beyond the curve."""
    steps = F.array(*[F.lit(h) for h in monthly_hazard(curve)]).cast("array<double>")
    added = F.get(steps, stayed + months) - F.get(steps, stayed)
    return F.lit(1.0) - F.exp(-added * F.exp(risk))


def median_months_left(curve: BaselineCurve, risk: Column, stayed: Column) -> Column:
    """Fewest whole months, at least 1, within which the customer leaves with a chance of one half.

    Null if the curve ends before.
    """
    last = max(curve.durations, default=0)
    ahead = F.sequence(F.lit(1), F.lit(last) - stayed)
    likely = F.filter(ahead, lambda k: leave_probability(curve, risk, stayed, k) >= 0.5)
    return F.when(stayed < last, F.get(likely, F.lit(0)))
