"""Fantasy scoring: the model projection, value-feed points and the consensus."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fantasy points per unit of each box-score stat: points 1, rebounds 1.2,
# assists 1.5, blocks 3, steals 3, turnovers -1.
SCORING_WEIGHTS = {"pts": 1.0, "reb": 1.2, "ast": 1.5, "blk": 3.0, "stl": 3.0, "tov": -1.0}

RATE_STATS = ("pts", "reb", "ast", "blk", "stl", "tov")

# Fractional digits kept when projections are summed as integers, so that sums
# and the order of lineups do not depend on the order of addition.
POINT_SCALE = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_projection(minutes: Column | str, weights: dict[str, float] | None = None, rate_suffix: str = "_rate") -> Column:
    """``minutes * sum(rate * weight)`` over the six per-minute rates."""
    w = weights or SCORING_WEIGHTS
    per_minute = None
    for stat in RATE_STATS:
        term = F.col(f"{stat}{rate_suffix}") * F.lit(w[stat])
        per_minute = term if per_minute is None else per_minute + term
    return _col(minutes) * per_minute


def fantasy_points(stat: Callable[[str], Column]) -> Column:
    """Fantasy points of a box score, whose columns ``stat`` gives by name; NULL if one of them is."""
    return reduce(Column.__add__, [stat(s) * F.lit(SCORING_WEIGHTS[s]) for s in RATE_STATS])


def value_to_points(salary: Column | str, points_per_k: Column | str) -> Column:
    """Value-feed points: salary times points per 1,000 of salary."""
    return _col(salary) * _col(points_per_k) / F.lit(1000.0)


def nonzero_count(*sources: Column | str) -> Column:
    total = None
    for s in sources:
        term = F.when(_col(s) != F.lit(0.0), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def consensus_projection(*sources: Column | str) -> Column:
    """Mean of the sources that are not 0.0 (negatives count); 0.0 when all are zero."""
    total = None
    for s in sources:
        term = F.when(_col(s) != F.lit(0.0), _col(s)).otherwise(F.lit(0.0))
        total = term if total is None else total + term
    n = nonzero_count(*sources)
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def point_units(projected: Column | str) -> Column:
    """A projection as a BIGINT count of millionths, for exact sums and ranking."""
    return F.round(_col(projected) * F.lit(float(POINT_SCALE))).cast("long")


def units_to_points(units: Column | str) -> Column:
    return _col(units) / F.lit(float(POINT_SCALE))
