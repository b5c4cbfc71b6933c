"""Lineups as rows: scoring, validation, ranking and reports.

A lineup is ``ids ARRAY<BIGINT>`` of nine player_ids in slot order
(PG, PG, SG, SG, SF, SF, PF, PF, C).  Members are looked up in a per-slate map
from player_id to ``(position, salary, projected, nickname)``, joined to the
lineups on ``slate_id``.  One slate's map holds that slate's pool, a few hundred
players at most, so scoring needs one equi-join and no explode/re-group.  AQE
broadcasts the map table when its measured size is small and otherwise keeps a
shuffled join whose skewed partitions it splits.

Points are summed as integer millionths (``point_units``) so that totals and
the ranking do not depend on the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.functions.scoring import point_units, units_to_points

# Roster slots in order: two guards of each kind, two of each forward, one center.
SLOTS = ("PG", "PG", "SG", "SG", "SF", "SF", "PF", "PF", "C")
SLOT_NAMES = ("pg1", "pg2", "sg1", "sg2", "sf1", "sf2", "pf1", "pf2", "c")
# Each position with its number of slots, in slot order.
SPEC = (("PG", 2), ("SG", 2), ("SF", 2), ("PF", 2), ("C", 1))
SALARY_CAP = 60000

REASONS = ("size", "null", "repeat", "not_in_pool", "position", "cap")


def spec_slots(spec=SPEC) -> tuple[str, ...]:
    return tuple(pos for pos, n in spec for _ in range(n))


def position_pools(pool: DataFrame) -> DataFrame:
    """Pool players numbered from 0 within ``(slate_id, position)`` by player_id."""
    w = Window.partitionBy("slate_id", "position")
    return pool.select(
        "slate_id",
        "position",
        (F.row_number().over(w.orderBy("player_id")) - 1).cast("int").alias("idx"),
        F.count(F.lit(1)).over(w).cast("int").alias("pool_size"),
        "player_id",
        "nickname",
        "salary",
        "projected",
    )


def pool_lookup(pool: DataFrame) -> DataFrame:
    """Per slate: ``members`` map player_id -> (position, salary, units, projected, nickname)."""
    entry = F.struct(
        "player_id",
        F.struct(
            "position",
            F.col("salary").cast("long").alias("salary"),
            point_units("projected").alias("units"),
            "projected",
            "nickname",
        ),
    )
    return pool.groupBy("slate_id").agg(F.map_from_entries(F.collect_list(entry)).alias("members"))


def with_members(lineups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach each member's pool record (NULL when not in the slate's pool)."""
    joined = lineups.join(lookup, "slate_id", "left")
    members = F.transform("ids", lambda x: F.try_element_at(F.col("members"), x))
    return joined.withColumn("m", members).drop("members")


def _sum_field(field: str) -> Column:
    return F.aggregate("m", F.lit(0).cast("long"), lambda acc, s: acc + s[field])


def score(lineups: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``units``, ``points`` and ``salary``: member sums, NULL if any member is unknown."""
    df = with_members(lineups, lookup)
    df = df.withColumn("units", _sum_field("units")).withColumn("salary", _sum_field("salary"))
    return df.withColumn("points", units_to_points("units"))


def invalid_reason(cap: int = SALARY_CAP, slots=SLOTS, scenario_col: str | None = "scenario_id") -> Column:
    """First broken rule of a scored lineup (column ``m`` present), NULL when valid."""
    ids = F.col("ids")
    n = len(slots)
    has_null = F.exists(ids, lambda x: x.isNull())
    repeat = F.size(F.array_distinct(ids)) < F.size(ids)
    outside = F.exists("m", lambda s: s.isNull())
    if scenario_col is not None:
        outside = outside | F.coalesce(F.array_contains(ids, F.col(scenario_col)), F.lit(False))
    positions = F.transform("m", lambda s: s["position"])
    wrong_slot = ~F.coalesce(positions == F.array(*[F.lit(p) for p in slots]), F.lit(False))
    return (
        F.when(ids.isNull() | (F.size(ids) != n), "size")
        .when(has_null, "null")
        .when(repeat, "repeat")
        .when(outside, "not_in_pool")
        .when(wrong_slot, "position")
        .when(F.col("salary") > cap, "cap")
    )


def evaluate(lineups: DataFrame, lookup: DataFrame, cap: int = SALARY_CAP, scenario_col: str | None = "scenario_id") -> DataFrame:
    """Score lineups and add ``reason`` (NULL for a valid lineup)."""
    return score(lineups, lookup).withColumn("reason", invalid_reason(cap, SLOTS, scenario_col))


def lineup_order(*, ids_col: str = "ids", tie: str | None = "lineup_id") -> list[Column]:
    """Ranking order: points descending, salary ascending, ids ascending, then a tie key."""
    order = [F.col("units").desc(), F.col("salary").asc(), F.col(ids_col).asc()]
    if tie:
        order.append(F.col(tie).asc())
    return order


def rank_lineups(valid: DataFrame, group: tuple[str, ...], tie: str | None = "lineup_id") -> DataFrame:
    """Number lineups from 1 within each group in ranking order."""
    w = Window.partitionBy(*group).orderBy(*lineup_order(tie=tie))
    return valid.withColumn("rank", F.row_number().over(w).cast("int"))


def survivor_count(size: Column, rate: float) -> Column:
    """``round(size * rate)`` with halves rounded up (10 x 0.25 keeps 3)."""
    return F.round(size.cast("double") * F.lit(rate)).cast("int")


def select_survivors(ranked: DataFrame, sizes: DataFrame, group: tuple[str, ...], rate: float = 0.25) -> DataFrame:
    """Rows ranked within ``round(size * rate)``, where ``sizes`` gives each group's size."""
    joined = ranked.join(sizes, list(group))
    return joined.where(F.col("rank") <= survivor_count(F.col("size"), rate)).drop("size")


def canonical_ids(ids: Column | str = "ids", spec=SPEC) -> Column:
    """ids with each position's players in ascending order (order within a position ignored)."""
    arr = F.col(ids) if isinstance(ids, str) else ids
    parts = []
    start = 1
    for _pos, n in spec:
        parts.append(F.array_sort(F.slice(arr, start, n)))
        start += n
    return F.concat(*parts)


def top_distinct(ranked: DataFrame, group: tuple[str, ...], k: int = 100) -> DataFrame:
    """Best row of each class of equal lineups (same players per position), renumbered.

    The class key is the canonical id list; grouping by ``group + canonical``
    keeps the best rank and counts copies, then a window renumbers the classes.
    """
    classes = ranked.withColumn("canonical", canonical_ids()).groupBy(*group, "canonical").agg(
        F.min(F.struct("rank", "units", "points", "salary")).alias("best"), F.count(F.lit(1)).alias("copies")
    )
    w = Window.partitionBy(*group).orderBy(F.col("best.rank"))
    numbered = classes.withColumn("new_rank", F.row_number().over(w).cast("int"))
    return numbered.where(F.col("new_rank") <= k).select(
        *group,
        F.col("new_rank").alias("rank"),
        "canonical",
        "copies",
        F.col("best.points").alias("points"),
        F.col("best.salary").alias("salary"),
    )


def slot_names(report: DataFrame, lookup: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Add one nickname column per slot from the slate's pool map."""
    joined = report.join(lookup, "slate_id", "left")
    names = [
        F.try_element_at(F.col("members"), F.try_element_at(F.col(ids_col), F.lit(i + 1)))["nickname"].alias(n)
        for i, n in enumerate(SLOT_NAMES)
    ]
    return joined.select(*[c for c in report.columns], *names)


def best_lineup(report: DataFrame, group: tuple[str, ...], rank: int = 1) -> DataFrame:
    """Per group, the report row of the highest generation that has any row, at ``rank``."""
    last_gen = report.groupBy(*group).agg(F.max("generation").alias("generation"))
    return report.join(last_gen, [*group, "generation"], "left_semi").where(F.col("rank") == rank)


def exposure(report: DataFrame, pool: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """How many of each group's reported lineups hold each player, and their share of the report.

    ``report`` holds ``group`` and ``ids``; repeated lineups count each time, and
    the order of players doesn't matter.  Nicknames come from ``pool``.
    """
    sizes = report.groupBy(*group).agg(F.count(F.lit(1)).alias("reported"))
    held = report.select(*group, F.explode("ids").alias("player_id")).groupBy(*group, "player_id").agg(F.count(F.lit(1)).alias("lineups"))
    named = held.join(sizes, list(group)).join(pool.select("slate_id", "player_id", "nickname"), ["slate_id", "player_id"])
    return named.select(*group, "player_id", "nickname", "lineups", (F.col("lineups") / F.col("reported")).alias("share"))
