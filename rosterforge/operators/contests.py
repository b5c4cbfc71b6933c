"""Exact lineups for any contest rules, and sets of lineups for many entries.

A slate's pool is cut to the players that can matter, which bounds it by the
number of distinct salaries, and then searched as one group; slates run in
parallel.  Two searches cover what position-by-position joins can't:

* ``best_lineups``: slots that several positions fill, and a limit per team.
  Players are added team by team.  Of the partial lineups with equal counts per
  position, one that is dearer and no better than another is dropped.
* ``entered_lineups``: lineups in ranking order for as long as they are asked for,
  and again without the players that have been entered often enough.

Points are compared as whole millionths; equal lineups go by lower salary, then
by the smaller list of ids.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterforge.functions.scoring import POINT_SCALE, point_units
from rosterforge.operators.lineups import SALARY_CAP, SPEC
from rosterforge.operators.search import best_of_players

BEST = "slate_id bigint, ids array<bigint>, slots array<bigint>, points double, salary bigint"
ENTERED = "slate_id bigint, entry int, ids array<bigint>, points double, salary bigint"


@dataclass(frozen=True)
class ContestRules:
    """``slots`` lists the positions that may fill each slot; ``team_limit`` is None for no limit."""

    slots: tuple[tuple[str, ...], ...]
    cap: int
    team_limit: int | None = None

    @property
    def positions(self) -> list[str]:
        return sorted({p for slot in self.slots for p in slot})


FIXED_SLOTS = ContestRules(tuple((p,) for p, n in SPEC for _ in range(n)), SALARY_CAP)
# One player of each position, a guard, a forward and anyone, all of different teams.
FLEXIBLE_SLOTS = ContestRules(
    (("PG",), ("SG",), ("SF",), ("PF",), ("C",), ("PG", "SG"), ("SF", "PF"), ("PG", "SG", "SF", "PF", "C")), 50000, 1
)


def _leading(pool: DataFrame, keys: list[str], keep: int | Column) -> DataFrame:
    """The ``keep`` best players of each group of ``keys``, as ``units`` and the columns the searches read."""
    best = Window.partitionBy(*keys).orderBy(F.desc("units"), "player_id")
    ranked = pool.withColumn("units", point_units("projected")).withColumn("place", F.row_number().over(best))
    return ranked.where(F.col("place") <= keep).drop("place", "projected")


# -- flexible slots and team limits -------------------------------------------------

class _Partials:
    """Partial lineups as parallel arrays.

    ``counts`` encodes how many players of each position a lineup has, and
    ``members`` has a bit for each player, the smallest id highest.  Of lineups of
    equal size the one with the larger bits has the smaller list of ids.
    """

    def __init__(self, counts: np.ndarray, salary: np.ndarray, units: np.ndarray, members: np.ndarray):
        self.counts, self.salary, self.units, self.members = counts, salary, units, members

    def only(self, rows: np.ndarray) -> _Partials:
        return _Partials(self.counts[rows], self.salary[rows], self.units[rows], self.members[:, rows])

    def plus(self, step: int, salary: int, units: int, bits: np.ndarray) -> _Partials:
        return _Partials(self.counts + step, self.salary + salary, self.units + units, self.members | bits[:, None])

    @staticmethod
    def joined(parts: list[_Partials]) -> _Partials:
        return _Partials(
            *(np.concatenate([getattr(p, c) for p in parts]) for c in ("counts", "salary", "units")),
            np.concatenate([p.members for p in parts], axis=1),
        )

    def undominated(self) -> _Partials:
        """Those that no other with the same counts matches in points for the same salary or less."""
        order = np.lexsort((*(~self.members[::-1]), -self.units, self.salary, self.counts))
        counts = self.counts[order]
        group = np.cumsum(np.diff(counts, prepend=counts[:1]) != 0)
        best = np.maximum.accumulate((group << 44) + self.units[order])
        return self.only(order[np.diff(best, prepend=-1) > 0])


def fillable_counts(rules: ContestRules) -> dict[tuple[int, ...], int]:
    """Every number of players per position that some of the slots can hold, with the players in all."""
    place = {p: i for i, p in enumerate(rules.positions)}
    found = {(0,) * len(place)}
    for slot in rules.slots:
        found |= {c[:i] + (c[i] + 1,) + c[i + 1:] for c in found for i in (place[p] for p in slot)}
    return {c: sum(c) for c in found}


def assign_slots(players: list[tuple[int, str]], slots: tuple[tuple[str, ...], ...]) -> list[int] | None:
    """The players' ids in an order that fills the slots, or None if there is none."""
    if not slots:
        return []
    for i, (player_id, position) in enumerate(players):
        if position in slots[0]:
            rest = assign_slots(players[:i] + players[i + 1:], slots[1:])
            if rest is not None:
                return [player_id, *rest]
    return None


def best_of_pool(pool: pd.DataFrame, rules: ContestRules) -> tuple[list[int], int, int] | None:
    """The best lineup's ids, points in millionths and salary, or None if no lineup is valid."""
    pool = pool.sort_values("player_id").reset_index(drop=True)
    size, base = len(rules.slots), len(rules.slots) + 1
    step = {p: base**i for i, p in enumerate(rules.positions)}
    sizes = {sum(n * base**i for i, n in enumerate(c)): total for c, total in fillable_counts(rules).items()}
    fillable = np.array(sorted(sizes))
    missing = np.array([size - sizes[c] for c in fillable])
    cheapest = int(pool["salary"].min())
    planes = len(pool) // 64 + 1
    bits = np.zeros((len(pool), planes), np.uint64)
    at = np.arange(len(pool))
    bits[at, at // 64] = np.uint64(1) << (63 - at % 64).astype(np.uint64)

    def possible(found: _Partials) -> _Partials:
        """Those that the slots can hold and the cap leaves room to complete."""
        where = np.minimum(np.searchsorted(fillable, found.counts), len(fillable) - 1)
        return found.only((fillable[where] == found.counts) & (found.salary + missing[where] * cheapest <= rules.cap))

    zero = np.zeros(1, np.int64)
    found = _Partials(zero, zero, zero, np.zeros((planes, 1), np.uint64))
    # Players without a team clash with nobody, so each is a team alone; so is everybody without a limit.
    alone = pool["team"].isna() if rules.team_limit else pd.Series(True, pool.index)
    team = pool["team"].astype(object).where(~alone, [(i,) for i in pool.index])
    for _, mates in pool.groupby(team, sort=False):
        # Partial lineups by the number of this team's players in them.
        layers = [[found]] + [[] for _ in range(rules.team_limit or 1)]
        for i, player in zip(mates.index, mates.itertuples()):
            for taken in range(len(layers) - 2, -1, -1):
                for part in layers[taken]:
                    layers[taken + 1].append(possible(part.plus(step[player.position], player.salary, player.units, bits[i])))
            if len(layers) > 2:
                layers[1:] = [[_Partials.joined(layer).undominated()] if layer else [] for layer in layers[1:]]
        found = _Partials.joined([part for layer in layers for part in layer]).undominated()
    found = found.only(np.isin(found.counts, [c for c, total in sizes.items() if total == size]))
    if not len(found.units):
        return None
    best = np.lexsort((*(~found.members[::-1]), found.salary, -found.units))[0]
    chosen = (bits & found.members[:, best]).any(axis=1)
    return pool["player_id"][chosen].tolist(), int(found.units[best]), int(found.salary[best])


def best_lineups(pool: DataFrame, rules: ContestRules) -> DataFrame:
    """Each slate's best lineup under ``rules`` (see BEST); a slate without a valid one gives no row.

    ``pool`` holds slate_id, player_id, position, team, salary and projected.  A
    player of the same team, position and salary as enough better ones is never
    needed, so the rest of a slate is small however many players it lists.
    """
    useful = pool.where(F.col("position").isin(rules.positions)).select("slate_id", "player_id", "position", "team", "salary", "projected")
    # Of equal teammates at most the limit plays; players without a team may fill every slot.
    keep = F.when(F.col("team").isNull(), len(rules.slots)).otherwise(rules.team_limit or len(rules.slots))
    small = _leading(useful, ["slate_id", "team", "position", "salary"], keep)

    def solve(players: pd.DataFrame) -> pd.DataFrame:
        best = best_of_pool(players, rules)
        if best is None:
            return pd.DataFrame(columns=["slate_id", "ids", "slots", "points", "salary"])
        ids, units, salary = best
        position = dict(zip(players["player_id"], players["position"]))
        slots = assign_slots([(i, position[i]) for i in ids], rules.slots)
        return pd.DataFrame([(players["slate_id"].iloc[0], ids, slots, units / POINT_SCALE, salary)], columns=["slate_id", "ids", "slots", "points", "salary"])

    return small.groupBy("slate_id").applyInPandas(solve, BEST)


# -- many entries ---------------------------------------------------------------------

class RankedLineups:
    """A pool's valid lineups in ranking order, each worked out when asked for.

    For each position and budget a table holds the value of the best way to fill
    that position and those after it.  With it the best completion of any partial
    lineup is known, so a queue of partial lineups yields whole ones in order and
    never looks into one that leads nowhere.
    """

    def __init__(self, players: pd.DataFrame, cap: int = SALARY_CAP, spec: tuple[tuple[str, int], ...] = SPEC):
        self.unit = math.gcd(cap, *players["salary"].tolist()) or 1
        # Points first, then the lower salary.
        self.weight = cap + 1
        self.blocks = []
        for position, slots in spec:
            own = players[players["position"] == position].sort_values("player_id")
            rows = list(zip(own["player_id"].tolist(), own["salary"].tolist(), own["units"].tolist()))
            sums = [([r[0] for r in c], sum(r[1] for r in c), sum(r[2] for r in c)) for c in itertools.combinations(rows, slots)]
            self.blocks.append([(ids, salary // self.unit, units * self.weight - salary) for ids, salary, units in sums if salary <= cap])
        self.budget = cap // self.unit
        self.none = np.iinfo(np.int64).min // 4
        best = np.zeros(self.budget + 1, np.int64)
        self.best, self.choice = [best], []
        for block in reversed(self.blocks):
            after, best = best, np.full(self.budget + 1, self.none)
            choice = np.zeros(self.budget + 1, np.int64)
            for number, (_, cost, value) in enumerate(block):
                total = after[:self.budget + 1 - cost] + value
                # Choices come in order of their ids, so an equal one gives way to those before it.
                better = total > best[cost:]
                best[cost:][better], choice[cost:][better] = total[better], number
            best[best < 0] = self.none
            self.best.insert(0, best)
            self.choice.insert(0, choice)

    def _completed(self, ids: list[int], depth: int, budget: int) -> list[int]:
        for at in range(depth, len(self.blocks)):
            own, cost, _ = self.blocks[at][self.choice[at][budget]]
            ids, budget = ids + own, budget - cost
        return ids

    def __iter__(self) -> Iterator[tuple[list[int], int, int]]:
        """Ids in slot order, points in millionths and salary of every valid lineup."""
        queue = []

        def add(ids: list[int], depth: int, budget: int, value: int) -> None:
            total = value + int(self.best[depth][budget])
            if total >= 0:
                heapq.heappush(queue, (-total, self._completed(ids, depth, budget), depth, ids, budget, value))

        add([], 0, self.budget, 0)
        while queue:
            total, whole, depth, ids, budget, value = heapq.heappop(queue)
            if depth == len(self.blocks):
                units = -(total // self.weight)
                yield whole, units, units * self.weight + total
                continue
            for own, cost, worth in self.blocks[depth]:
                if cost <= budget:
                    add(ids + own, depth + 1, budget - cost, value + worth)


def enter_lineups(players: pd.DataFrame, entries: int, max_use: int, cap: int = SALARY_CAP) -> list[tuple[list[int], int, int]]:
    """Lineups in ranking order, each unless one of its players is in ``max_use`` entered before it."""
    entered: list[tuple[list[int], int, int]] = []
    used = dict.fromkeys(players["player_id"].tolist(), 0)
    while len(entered) < entries and max_use > 0:
        left = players[[used[i] < max_use for i in players["player_id"]]]
        # Of the lineups without spent players, exactly those entered come first.
        start = sum(all(used[i] < max_use for i in ids) for ids, _, _ in entered)
        for lineup in itertools.islice(RankedLineups(left, cap), start, None) if len(left) else ():
            entered.append(lineup)
            for i in lineup[0]:
                used[i] += 1
            if len(entered) == entries or any(used[i] >= max_use for i in lineup[0]):
                break
        else:
            break
    return entered


def entered_lineups(pool: DataFrame, entries: int = 20, max_use: int = 10, cap: int = SALARY_CAP) -> DataFrame:
    """Each slate's lineups for entering a contest ``entries`` times (see ENTERED).

    No player is in more than ``max_use`` of them.  ``pool`` holds slate_id,
    player_id, position, salary and projected.
    """
    size = sum(n for _, n in SPEC)
    # A player whom this many beat at the same price has no turn: for each of them, the lineup
    # with that player instead is entered earlier, unless the player is spent or in it already.
    ahead = entries + size * entries // max(1, max_use) + size
    useful = pool.where(F.col("position").isin([p for p, _ in SPEC])).select("slate_id", "player_id", "position", "salary", "projected")

    def solve(players: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (players["slate_id"].iloc[0], n, ids, units / POINT_SCALE, salary)
            for n, (ids, units, salary) in enumerate(enter_lineups(players, entries, max_use, cap), 1)
        ]
        return pd.DataFrame(rows, columns=["slate_id", "entry", "ids", "points", "salary"])

    return _leading(useful, ["slate_id", "position", "salary"], ahead).groupBy("slate_id").applyInPandas(solve, ENTERED)


# -- repairs ----------------------------------------------------------------------------

REPAIRED = "slate_id bigint, scenario_id bigint, had array<bigint>, kept int, ids array<bigint>, points double, salary bigint"
# Worth of a player who stays, in millionths of a point: more than any lineup's points.
STAYS = 10**10


def repaired_lineups(broken: DataFrame, pool: DataFrame, cap: int = SALARY_CAP) -> DataFrame:
    """For each broken lineup the valid one that shares the most players with it, then the best of those.

    ``broken`` holds lineup_id, slate_id, scenario_id (a player left out) and ids,
    in any order, with repeats or NULLs.  Lineups with the same players are repaired
    once.  One that can't be made valid gives no row.
    """
    fields = ["player_id", "position", "salary", "units"]
    players = pool.select("slate_id", "player_id", "position", F.col("salary").cast("long").alias("salary"), point_units("projected").alias("units")).dropna()
    pools = players.groupBy("slate_id").agg(F.collect_list(F.struct(*fields)).alias("players"))
    pools = pools.select("slate_id", *[F.col(f"players.{field}").alias(field) for field in fields])
    had = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("ids", F.array().cast("array<bigint>")))))
    named = broken.select("lineup_id", "slate_id", "scenario_id", had.alias("had"))
    key = ["slate_id", "scenario_id", "had"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for slate_id, scenario_id, had, *players in batch[[*key, *fields]].itertuples(index=False):
                left = pd.DataFrame(dict(zip(fields, players)))
                left = left[left["player_id"] != scenario_id]
                left = left.assign(units=left["units"] + STAYS * left["player_id"].isin(had))
                for salary, units, ids in zip(*best_of_players(left, 1, cap)):
                    rows.append((slate_id, scenario_id, had, units // STAYS, ids, units % STAYS / POINT_SCALE, salary))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPAIRED.split(", ")])

    # A lineup is a few bytes but takes a while to repair, so they are dealt to all tasks whatever their size.
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = named.select(*key).repartition(tasks, *key).distinct().join(F.broadcast(pools), "slate_id").mapInPandas(solve, REPAIRED)
    return named.join(solved, key).select("lineup_id", "slate_id", "kept", "ids", "points", "salary")
