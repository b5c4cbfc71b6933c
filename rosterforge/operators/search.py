"""Lineup search: exact k-best lineups and an evolutionary search, as Spark jobs.

The question: choose 2 PG, 2 SG, 2 SF, 2 PF and 1 C, all different, salary at
most the cap, with the most projected points.  Many independent searches run
together; a search *group* is ``(slate_id, scenario_id)``, where a scenario
leaves one player out of the slate's pool (``scenario_id`` is that player_id,
or -1 for the full pool).

Exact search (``optimal_lineups``) solves each group in one task, adding one
position at a time.  A partial lineup is dropped once ``k`` better ones cost no
more: whatever completes it completes those as well.  That is exact because each
player has one position, and positions are added in slot order so the id tie-break
agrees.  Before grouping, each (position, salary) bucket is cut to the players that
can matter, so a group's size is bounded by the number of distinct salaries, not by
how many players are listed.

Evolutionary search keeps lineups as rows.  Every draw is a hash of the seed and
the row's keys (``functions.draws``), so results do not depend on partitioning,
and each generation is written out before the next starts, which bounds the plan
and lets a stopped search resume.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterforge.functions.draws import draw_index, draw_indices, draw_key, uniform, uniforms, with_key
from rosterforge.functions.scoring import point_units, units_to_points
from rosterforge.operators.lineups import SALARY_CAP, SLOTS, SPEC, lineup_order, survivor_count

GROUP = ("slate_id", "scenario_id")
PLAYER_ARRAYS = ("player_ids", "salaries", "units_each")
# Lineups of a group that are drawn or bred at once, which bounds a task's memory.
CHUNK = 10_000
MISSING = -2**63
NEVER = 2**50
# Pairs of partial lineups that the exact search compares at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1_000_000
# A group may breed this many attempts for each missing lineup, or a little more than its last generation took.
MOST_ATTEMPTS, MARGIN = 50, 1.15


# ----------------------------------------------------------------------------
# Pools per search group
# ----------------------------------------------------------------------------

def slate_pools(pool: DataFrame, spec=SPEC) -> DataFrame:
    """Per slate: its players' ids, salaries and points as parallel arrays, and one sorted id array per position."""
    player = F.struct("player_id", F.col("salary").cast("long").alias("salary"), point_units("projected").alias("units"))
    per_position = [
        F.array_sort(F.collect_list(F.when(F.col("position") == pos, F.col("player_id")))).alias(f"pos_{pos}")
        for pos, _ in spec
    ]
    grouped = pool.groupBy("slate_id").agg(F.collect_list(player).alias("players"), *per_position)
    arrays = [F.col(f"players.{field}").alias(name) for field, name in zip(("player_id", "salary", "units"), PLAYER_ARRAYS)]
    return grouped.select("slate_id", *arrays, *[f"pos_{pos}" for pos, _ in spec])


def group_pools(groups: DataFrame, pools: DataFrame, spec=SPEC) -> DataFrame:
    """Pools of each ``(slate_id, scenario_id)`` group, without the scenario's player."""
    joined = groups.select(*GROUP).distinct().join(pools, "slate_id", "inner")
    return joined.select(
        *GROUP,
        *PLAYER_ARRAYS,
        *[F.filter(f"pos_{pos}", lambda x: x != F.col("scenario_id")).alias(f"pos_{pos}") for pos, _ in spec],
    )


def _draw_from(arr: Column, u: Column) -> Column:
    return F.when(F.size(arr) > 0, F.try_element_at(arr, draw_index(u, F.size(arr)) + 1))


def _numbers(column: pa.ListArray, row: int) -> np.ndarray:
    """One row of a column of whole-number arrays, MISSING for NULL."""
    return column[row].values.cast(pa.int64()).fill_null(MISSING).to_numpy(zero_copy_only=False)


class _Players:
    """A group's players, each named by its place in the ascending list of ids, which makes lookups cheap."""

    def __init__(self, group: dict):
        self.ids, first = np.unique(group["player_ids"], return_index=True)
        salary, units = group["salaries"][first], group["units_each"][first]
        # A player without a salary or points fits no lineup, nor does one outside the pool, who has the last place.
        self.salary = np.append(np.where((salary == MISSING) | (units == MISSING), NEVER, salary), NEVER)
        self.units = np.append(units, 0)
        self.by_slot = [self.places(group[f"pos_{position}"]) for position in SLOTS]

    def places(self, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.ids, ids)
        return np.where(self.ids[np.minimum(at, len(self.ids) - 1)] == ids, at, len(self.ids)).astype(np.int32)

    def first_valid(self, make: Callable[[np.ndarray], np.ndarray], wanted: int, last: int, cap: int) -> tuple[np.ndarray, ...]:
        """The first ``wanted`` valid ones of the lineups that attempts ``1..last`` make: attempts, ids, units and salaries.

        ``make`` returns the places of each attempt's players, one column for each
        slot.  A valid lineup has nine different players and costs at most ``cap``.
        No more attempts are made than are needed, give or take a few.
        """
        none = np.empty(0, np.int64)
        found, have, start = [(none, np.empty((0, len(SLOTS)), np.int64), none, none)], 0, 1
        while have < wanted and start <= last:
            attempts = np.arange(start, min(start + min(CHUNK, 2 * (wanted - have) + 100) - 1, last) + 1)
            at = make(attempts)
            salary, ordered = self.salary[at].sum(axis=1), np.sort(at, axis=1)
            ok = (salary <= cap) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            found.append((attempts[ok], self.ids[at[ok]], self.units[at[ok]].sum(axis=1), salary[ok]))
            have, start = have + int(ok.sum()), start + len(attempts)
        return tuple(np.concatenate(parts)[:wanted] for parts in zip(*found))


def _lineups_of(groups: DataFrame, build: Callable[[dict], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """The lineups that ``build`` gives for each row of ``groups``, with their points.

    It takes the row's arrays and numbers by name and returns ``columns`` by name,
    ids with one column for each slot.
    """
    schema = T.StructType([*[groups.schema[c] for c in GROUP], *T.StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = build({
                    name: _numbers(column, row) if pa.types.is_list(column.type) else column[row].as_py()
                    for name, column in zip(batch.schema.names, batch.columns)
                })
                n, slots = found["ids"].shape
                found["ids"] = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * slots, found["ids"].ravel())
                own = [batch.column(c).take(pa.array([row] * n, pa.int64())) for c in GROUP]
                yield pa.RecordBatch.from_arrays([*own, *[pa.array(found[c]) for c in schema.names[len(GROUP):]]], names=schema.names)

    return groups.mapInArrow(run, schema).withColumn("points", units_to_points("units"))


def _dealt(df: DataFrame) -> DataFrame:
    """Rows dealt to all tasks by group: a group is small but takes a while to search."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *GROUP)


def cheapest_salary(pool: DataFrame, groups: DataFrame, spec=SPEC) -> DataFrame:
    """Per group: the cheapest salary of a full lineup, NULL when a position is short."""
    members = groups.select(*GROUP).distinct().join(pool.select("slate_id", "player_id", "position", "salary"), "slate_id")
    members = members.where(F.col("player_id") != F.col("scenario_id"))
    need = F.create_map(*[x for pos, n in spec for x in (F.lit(pos), F.lit(n))])
    w = Window.partitionBy(*GROUP, "position").orderBy("salary", "player_id")
    cheap = members.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.try_element_at(need, F.col("position")))
    per_pos = cheap.groupBy(*GROUP, "position").agg(F.sum("salary").alias("s"), F.count(F.lit(1)).alias("n"))
    enough = F.col("n") == F.try_element_at(need, F.col("position"))
    totals = per_pos.groupBy(*GROUP).agg(
        F.sum("s").alias("cheapest"), F.count_if(enough).alias("full")
    )
    return totals.select(*GROUP, F.when(F.col("full") == len(spec), F.col("cheapest")).alias("cheapest"))


# ----------------------------------------------------------------------------
# Exact k-best lineups
# ----------------------------------------------------------------------------

def _leading(salary: np.ndarray, units: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Places of the entries that fewer than ``k`` better ones undercut or match in salary, best first.

    Better means more units, then a lower salary, then a smaller ``order``.
    """
    ranked = np.lexsort((order, salary, -units))
    kept, cheapest, limit = [], [], np.inf
    for place, cost in zip(ranked.tolist(), salary[ranked].tolist()):
        if cost < limit:
            kept.append(place)
            (heapq.heappush if len(cheapest) < k else heapq.heappushpop)(cheapest, -cost)
            limit = -cheapest[0] if len(cheapest) == k else np.inf
    return np.array(kept, dtype=np.int64)


def _id_order(ids: np.ndarray) -> np.ndarray:
    """The place of each row of ``ids`` in their lexicographic order."""
    order = np.empty(len(ids), dtype=np.int64)
    order[np.lexsort(ids.T[::-1])] = np.arange(len(ids))
    return order


def _extend(partial: tuple, block: tuple, room: int, k: int) -> tuple:
    """Every pairing of two sets of partial lineups (salary, units, ids) within ``room``, without those that can't lead."""
    (s1, u1, ids1), (s2, u2, ids2) = partial, block
    o1, o2 = _id_order(ids1), _id_order(ids2)
    a = b = np.empty(0, dtype=np.int64)
    step = max(1, PAIRS_AT_ONCE // max(1, len(s2)))
    for start in range(0, len(s1), step):
        i, j = np.nonzero(s1[start:start + step, None] + s2 <= room)
        a, b = np.concatenate([a, i + start]), np.concatenate([b, j])
        best = _leading(s1[a] + s2[b], u1[a] + u2[b], o1[a] * len(s2) + o2[b], k)
        a, b = a[best], b[best]
    return s1[a] + s2[b], u1[a] + u2[b], np.hstack([ids1[a], ids2[b]])


def _position_block(players: pd.DataFrame, slots: int, k: int) -> tuple:
    """The ways to fill one position's slots (salary, units, ids), without those that can't lead."""
    salary, units, ids = (players[c].to_numpy(np.int64) for c in ("salary", "units", "player_id"))
    useful = _leading(salary, units, ids, k + slots - 1)
    useful = useful[np.argsort(ids[useful], kind="stable")]
    salary, units, ids = salary[useful], units[useful], ids[useful, None]
    if slots == 2:
        a, b = np.nonzero(ids < ids.T)
        salary, units, ids = salary[a] + salary[b], units[a] + units[b], np.hstack([ids[a], ids[b]])
    best = _leading(salary, units, _id_order(ids), k)
    return salary[best], units[best], ids[best]


def best_of_players(players: pd.DataFrame, k: int, cap: int, spec=SPEC) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Salary, units and ids of the k best lineups of one pool, which holds player_id, position, salary and units."""
    blocks = [_position_block(players[players["position"] == position], slots, k) for position, slots in spec]
    found = blocks[0]
    full = all(len(salary) for salary, _, _ in blocks)
    for i, block in enumerate(blocks[1:], 1) if full else ():
        # What the positions still to add cost at least.
        rest = sum(int(salary.min()) for salary, _, _ in blocks[i + 1:])
        found = _extend(found, block, cap - rest, k)
    fits = (found[0] <= cap) & full
    return tuple(part[fits][:k] for part in found)


def optimal_lineups(pool: DataFrame, group: tuple[str, ...] = ("slate_id",), k: int = 10, cap: int = SALARY_CAP, spec=SPEC) -> DataFrame:
    """The k best lineups per group, found exactly.

    ``pool`` holds ``group`` columns, player_id, position, salary and projected.
    Returns ``group``, rank, ids (slot order, ascending within a position),
    points, salary and units.
    """
    if any(slots > 2 for _, slots in spec):
        raise ValueError("positions with more than two slots are not supported")

    def solve(key: tuple, players: pd.DataFrame) -> pd.DataFrame:
        salary, units, ids = best_of_players(players, k, cap, spec)
        best = pd.DataFrame({"rank": np.arange(1, len(salary) + 1), "ids": pd.Series(list(ids), dtype=object), "salary": salary, "units": units})
        return best.assign(**dict(zip(group, key)))[[*group, "rank", "ids", "salary", "units"]]

    players = pool.select(
        *group, "player_id", "position", F.col("salary").cast("long").alias("salary"), point_units("projected").alias("units")
    ).dropna()
    bucket = Window.partitionBy(*group, "position", "salary").orderBy(F.col("units").desc(), F.col("player_id").asc())
    useful = players.withColumn("r", F.row_number().over(bucket)).where(F.col("r") <= k + 1).drop("r")
    # A pool is small but takes a while to solve, so the groups are dealt to all tasks whatever their size.
    tasks = int(pool.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"`{g}` {pool.schema[g].dataType.simpleString()}" for g in group)
    solved = useful.repartition(tasks, *group).groupBy(*group).applyInPandas(
        solve, f"{schema}, rank int, ids array<bigint>, salary bigint, units bigint"
    )
    return solved.select(*group, "rank", "ids", units_to_points("units").alias("points"), "salary", "units")


def leave_one_out_pools(pool: DataFrame, best: DataFrame) -> DataFrame:
    """The pool of each slate once per player of its best lineup, without that player."""
    excluded = best.select("slate_id", F.explode("ids").alias("excluded_id"))
    return excluded.join(pool, "slate_id").where(F.col("player_id") != F.col("excluded_id"))


# ----------------------------------------------------------------------------
# Evolutionary search steps
# ----------------------------------------------------------------------------

def sample_lineups(
    pools: DataFrame,
    size: int,
    seed: int,
    cap: int = SALARY_CAP,
    attempts: int | None = None,
    generation: int = 1,
) -> DataFrame:
    """The first ``size`` valid lineups per group among attempts ``1..attempts``.

    Attempts are numbered and each is drawn from its own hash, so a larger
    ``attempts`` only adds later attempts: the kept lineups are the same for any
    attempt budget that is large enough, and a group short of ``size`` shows
    that the budget was too small.
    """
    last = attempts if attempts is not None else size * 4
    keyed = _dealt(pools.withColumn("sample", draw_key(seed, "sample", *GROUP, generation)))

    def sampled(group: dict) -> dict[str, np.ndarray]:
        key, players = np.array([group["sample"]]).astype(np.uint64), _Players(group)

        def draw(attempts: np.ndarray) -> np.ndarray:
            own = with_key(key, attempts)
            return np.stack([able[draw_indices(with_key(own, i), len(able))] for i, able in enumerate(players.by_slot)], axis=1)

        fillable = all(len(able) for able in players.by_slot)
        _, ids, units, salary = players.first_valid(draw, size if fillable else 0, last, cap)
        return {"lineup_no": np.arange(1, len(ids) + 1), "ids": ids, "units": units, "salary": salary}

    found = _lineups_of(keyed, sampled, "lineup_no bigint, ids array<bigint>, units bigint, salary bigint")
    return found.select(*GROUP, "lineup_no", "ids", "units", "points", "salary")


def crossover_ids(ids_a: Column, ids_b: Column, seed: int, keys: tuple, n_slots: int = len(SLOTS)) -> Column:
    """Slot by slot, parent a's or parent b's player with equal chance."""
    return F.array(*_crossed_slots(ids_a, ids_b, seed, keys, n_slots))


def _crossed_slots(ids_a: Column, ids_b: Column, seed: int, keys: tuple, n_slots: int) -> list[Column]:
    return [
        F.when(uniform(seed, "cross", *keys, i) < 0.5, F.try_element_at(ids_a, F.lit(i + 1))).otherwise(
            F.try_element_at(ids_b, F.lit(i + 1))
        )
        for i in range(n_slots)
    ]


def _mutated_slots(slots_in: list[Column], rate: float, seed: int, keys: tuple, slots=SLOTS) -> list[Column]:
    out = []
    for i, (current, pos) in enumerate(zip(slots_in, slots)):
        if rate <= 0:
            out.append(current)
            continue
        drawn = _draw_from(F.col(f"pos_{pos}"), uniform(seed, "mutate-draw", *keys, i))
        out.append(F.when(uniform(seed, "mutate", *keys, i) < rate, F.coalesce(drawn, current)).otherwise(current))
    return out


def _inverted_slots(slots_in: list[Column], rate: float, seed: int, keys: tuple, spec=SPEC) -> list[Column]:
    out = []
    start = 0
    for pos, n in spec:
        block = slots_in[start:start + n]
        if n == 2 and rate > 0:
            swap = uniform(seed, "invert", *keys, F.lit(pos)) < rate
            block = [F.when(swap, block[1]).otherwise(block[0]), F.when(swap, block[0]).otherwise(block[1])]
        out.extend(block)
        start += n
    return out


def mutate_ids(ids: Column, rate: float, seed: int, keys: tuple, slots=SLOTS) -> Column:
    """Each slot, with chance ``rate``, redrawn from the pool of the slot's position."""
    current = [F.try_element_at(ids, F.lit(i + 1)) for i in range(len(slots))]
    return F.array(*_mutated_slots(current, rate, seed, keys, slots))


def invert_ids(ids: Column, rate: float, seed: int, keys: tuple, spec=SPEC) -> Column:
    """Each two-slot position, with chance ``rate``, has its two slots swapped."""
    n = sum(c for _, c in spec)
    current = [F.try_element_at(ids, F.lit(i + 1)) for i in range(n)]
    return F.array(*_inverted_slots(current, rate, seed, keys, spec))


BREEDING_DRAWS = ("parent-a", "parent-b", "cross", "mutate", "mutate-draw", "invert")


def breed(keys: dict, parents: np.ndarray, by_slot: list[np.ndarray], attempts: np.ndarray, mutation: float, inversion: float) -> np.ndarray:
    """The child of each attempt, valid or not.

    Two of the ``parents`` are drawn (possibly the same one) and crossed slot by
    slot; the child is then mutated, by players from ``by_slot``, and inverted.
    ``keys`` holds the hashes that the draws start from.
    """
    own = {purpose: with_key(keys[purpose], attempts) for purpose in BREEDING_DRAWS}
    a, b = (parents[draw_indices(own[purpose], len(parents))] for purpose in ("parent-a", "parent-b"))
    children = np.empty_like(a)
    for i, able in enumerate(by_slot):
        children[:, i] = np.where(uniforms(with_key(own["cross"], i)) < 0.5, a[:, i], b[:, i])
        if len(able):
            changed = np.flatnonzero(uniforms(with_key(own["mutate"], i)) < mutation)
            children[changed, i] = able[draw_indices(with_key(own["mutate-draw"][changed], i), len(able))]
    for position, slots in SPEC:
        if slots == 2:
            at, swap = SLOTS.index(position), uniforms(with_key(own["invert"], position)) < inversion
            children[swap, at], children[swap, at + 1] = children[swap, at + 1], children[swap, at]
    return children


def rank_population(population: DataFrame, tie: str = "lineup_no") -> DataFrame:
    w = Window.partitionBy(*GROUP).orderBy(*lineup_order(tie=tie))
    return population.withColumn("rank", F.row_number().over(w).cast("int"))


def next_generation(
    population: DataFrame,
    pools: DataFrame,
    *,
    size: int | DataFrame,
    survival: float,
    mutation: float,
    inversion: float,
    seed: int,
    cap: int = SALARY_CAP,
    last: int | None = None,
    leaders: int = 100,
) -> DataFrame:
    """Survivors of ``population`` plus valid offspring, up to ``size`` per group.

    ``population`` holds ``GROUP, generation, lineup_no, ids, units, points,
    salary`` and, when already ranked, ``rank``; ``generation`` is the group's
    current one.  Each group moves to its next generation, so groups at different
    generations advance together.  ``size`` is an int or a DataFrame ``GROUP,
    size``.  Survivors are the best ``round(size * survival)`` lineups; the first
    valid offspring of numbered breeding attempts fill up the rest.

    A group's survivors meet in one task, which breeds and ranks its whole next
    generation; that is bounded by ``size``, and groups run side by side.  The new
    population is numbered by ``lineup_no`` (survivors first by rank, offspring in
    attempt order) and ranked.  ``attempts`` tells how many its offspring took.

    With ``last``, a group goes on to that generation in the same task.  Of the
    generations on the way only the ``leaders`` best lineups are returned.
    """
    ranked = population if "rank" in population.columns else rank_population(population)
    if isinstance(size, int):
        with_size = ranked.withColumn("size", F.lit(size).cast("long"))
    else:
        with_size = ranked.join(F.broadcast(size.select(*GROUP, F.col("size").cast("long").alias("size"))), list(GROUP))
    took = F.col("attempts") if "attempts" in ranked.columns else F.lit(None).cast("long")
    survivors = with_size.where(F.col("rank") <= survivor_count(F.col("size"), survival)).select(
        *GROUP, "generation", "size", took.alias("took"), F.struct("rank", "ids", "units", "salary").alias("s")
    )
    parents = _dealt(survivors).groupBy(*GROUP).agg(
        F.max("generation").cast("int").alias("generation"), F.first("size").alias("size"), F.max("took").alias("took"), F.collect_list("s").alias("s")
    )
    parents = parents.select(
        *GROUP, "generation", "size", "took", survivor_count(F.col("size"), survival).cast("int").alias("survivors"), F.col("s.rank").alias("ranks"), F.flatten("s.ids").alias("ids"),
        F.col("s.units").alias("units"), F.col("s.salary").alias("salary"),
        *[draw_key(seed, purpose, *GROUP).alias(purpose) for purpose in BREEDING_DRAWS],
    )

    def advanced(group: dict) -> dict[str, np.ndarray]:
        players, took, made = _Players(group), group["took"] or 0, []
        order = np.argsort(group["ranks"])
        ids, units, salary = group["ids"].reshape(-1, len(SLOTS))[order], group["units"][order], group["salary"][order]
        final = group["generation"] + 1 if last is None else last
        for generation in range(group["generation"] + 1, final + 1):
            kept, needed = (part[:group["survivors"]] for part in (ids, units, salary)), group["size"] - min(len(ids), group["survivors"])
            parents = players.places(ids[:group["survivors"]])
            keys = {purpose: with_key(np.array([group[purpose]]).astype(np.uint64), generation) for purpose in BREEDING_DRAWS}
            attempts, *bred = players.first_valid(
                lambda n: breed(keys, parents, players.by_slot, n, mutation, inversion), needed, math.ceil(max(needed * MOST_ATTEMPTS, took * MARGIN)), cap
            )
            ids, units, salary = (np.concatenate(parts) for parts in zip(kept, bred))
            # Equal lineups stay in the order of their numbers.
            best = np.lexsort((*ids.T[::-1], salary, -units))
            ids, units, salary = ids[best], units[best], salary[best]
            took = int(attempts[-1]) if len(attempts) else 0
            n = len(best) if generation == final else min(len(best), leaders)
            made.append({
                "generation": np.full(n, generation, np.int32), "lineup_no": best[:n] + 1, "rank": np.arange(1, n + 1, dtype=np.int32),
                "attempts": np.full(n, took), "ids": ids[:n], "units": units[:n], "salary": salary[:n],
            })
        found = {name: np.concatenate([one[name] for one in made]) for name in made[0]}
        return found | {"attempts": pa.array(found["attempts"], mask=found["attempts"] == 0)}

    columns = "generation int, lineup_no bigint, rank int, attempts bigint, ids array<bigint>, units bigint, salary bigint"
    return _lineups_of(parents.join(pools, list(GROUP)), advanced, columns)
