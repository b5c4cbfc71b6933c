"""Totals up to a date: what was known before each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(asked: DataFrame, events: DataFrame, key: str, date: str, values: tuple[str, ...]) -> DataFrame:
    """For each distinct ``key`` and ``date`` of ``asked``: totals of the events with that key and an earlier date.

    Returns ``key``, ``date``, ``events`` (their number) and, for each of
    ``values``, ``sum_`` and ``n_`` (its sum and how many are not NULL; 0 without
    any).  Events are added up by day first, and each day once to the running
    total, so the work doesn't grow with the number of dates asked for.  A NULL
    key or date matches nothing and gives no row.
    """
    names = ["events", *[f"{part}_{v}" for v in values for part in ("sum", "n")]]
    known = F.col(key).isNotNull() & F.col(date).isNotNull()
    daily = events.where(known).groupBy(key, date).agg(
        F.count(F.lit(1)).alias("events"), *[f(v).alias(f"{part}_{v}") for v in values for part, f in (("sum", F.sum), ("n", F.count))]
    )
    days = asked.where(known).select(key, date, F.lit(True).alias("asked")).distinct().unionByName(daily, allowMissingColumns=True)
    # A day that is asked for comes before the events of the same day.
    order = Window.partitionBy(key).orderBy(F.col(date), F.col("asked").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(key, date, "asked", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(c) for c in names])
    return running.where("asked").drop("asked")
