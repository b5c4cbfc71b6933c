"""Contest rules and many entries against trying every lineup of small pools."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest

from rosterforge.operators import contests as co
from rosterforge.operators import search as se
from tests.test_search import POOL_14, brute_force, pool_df

POOL = "slate_id bigint, player_id bigint, nickname string, position string, team string, salary int, projected double"


def made_up_pool(seed, size=14, teams=("AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG", "HHH", "III", None)):
    """Coarse prices and points, so that many lineups are equal."""
    draw = random.Random(seed)
    return [
        (1, draw.randrange(10**6), f"p{i}", draw.choice(["PG", "SG", "SF", "PF", "C"]), draw.choice(teams),
         draw.choice([4000, 5000, 6500, 8000]), draw.choice([20.0, 25.5, 30.0]))
        for i in range(size)
    ]


def best_by_trying(rows, rules):
    best = None
    for chosen in itertools.combinations(sorted(rows, key=lambda r: r[1]), len(rules.slots)):
        salary = sum(r[5] for r in chosen)
        teams = [r[4] for r in chosen if r[4] is not None]
        if salary > rules.cap or rules.team_limit and any(teams.count(t) > rules.team_limit for t in teams):
            continue
        if co.assign_slots([(r[1], r[3]) for r in chosen], rules.slots) is None:
            continue
        key = (-sum(round(r[6] * 1e6) for r in chosen), salary, [r[1] for r in chosen])
        best = key if best is None else min(best, key)
    return best and (best[2], -best[0] / 1e6, best[1])


@pytest.mark.parametrize("limit", [None, 1, 2, 3])
@pytest.mark.parametrize("cap", [42000, 47000])
def test_flexible_slots_and_team_limits_equal_trying_all(spark, limit, cap):
    rules = co.ContestRules(co.FLEXIBLE_SLOTS.slots, cap, limit)
    rows = [(slate, *r[1:]) for slate in range(12) for r in made_up_pool(slate, teams=("AAA", "BBB", "CCC", None) if limit and limit > 1 else made_up_pool.__defaults__[1])]
    got = {r.slate_id: r for r in co.best_lineups(spark.createDataFrame(rows, POOL), rules).collect()}
    want = {s: best_by_trying([r for r in rows if r[0] == s], rules) for s in range(12)}
    assert {s: (r.ids, r.points, r.salary) for s, r in got.items()} == {s: w for s, w in want.items() if w}
    assert got
    position = {(r[0], r[1]): r[3] for r in rows}
    for s, r in got.items():
        assert sorted(r.slots) == r.ids
        assert all(position[s, i] in slot for i, slot in zip(r.slots, rules.slots))


def test_fixed_slots_give_the_known_best_lineup(spark):
    pool = pool_df(spark, POOL_14).selectExpr("*", "cast(null as string) as team")
    best = co.best_lineups(pool, co.FIXED_SLOTS).first()
    assert (best.points, best.salary, best.slots) == (310.5, 59000, [1, 3, 5, 6, 7, 9, 11, 12, 13])
    assert co.best_lineups(pool, co.ContestRules(co.FIXED_SLOTS.slots, 45999)).count() == 0


def test_more_players_than_fit_one_word_of_bits():
    draw = random.Random(3)
    rows = [(1, i, f"p{i}", p, f"t{i % 40}", 4000 + 100 * draw.randrange(60), draw.randrange(10, 60) / 1.0) for i in range(30) for p in ("PG", "SG", "SF", "PF", "C")]
    pool = pd.DataFrame([(n, r[3], r[4], r[5], round(r[6] * 1e6)) for n, r in enumerate(rows)], columns=["player_id", "position", "team", "salary", "units"])
    pool = pool[pool.position.isin(["PG", "C"])]
    rules = co.ContestRules((("PG",), ("PG", "C")), 12000, 1)
    ids, units, salary = co.best_of_pool(pool, rules)
    pairs = itertools.combinations(pool.itertuples(index=False), 2)
    keys = [(-(a.units + b.units), a.salary + b.salary, [a.player_id, b.player_id]) for a, b in pairs
            if a.team != b.team and "PG" in (a.position, b.position) and a.salary + b.salary <= 12000]
    assert (-units, salary, ids) == min(keys)


def entered_by_walking(lineups, entries, max_use):
    used, out = {}, []
    for points, salary, ids in lineups:
        if len(out) < entries and all(used.get(i, 0) < max_use for i in ids):
            out.append((ids, points, salary))
            for i in ids:
                used[i] = used.get(i, 0) + 1
    return out


@pytest.mark.parametrize("entries,max_use", [(20, 10), (30, 4), (12, 1), (500, 200), (5, 0)])
def test_entries_equal_walking_through_all_lineups(spark, entries, max_use):
    draw = random.Random(entries)
    players = [(f"{p}{j}", p, draw.choice([4000, 5000, 6000, 7000, 9000]), draw.choice([20.0, 25.5, 30.0, 41.25]))
               for p in ("PG", "SG", "SF", "PF", "C") for j in range(draw.randint(3, 5))]
    pool = pool_df(spark, players).unionByName(pool_df(spark, POOL_14[:5], slate_id=2))
    got = co.entered_lineups(pool, entries, max_use, cap=52000).orderBy("slate_id", "entry").collect()
    want = entered_by_walking(brute_force(players, 52000), entries, max_use)
    assert [(r.slate_id, r.entry, r.ids, r.points, r.salary) for r in got] == [(1, n, *w) for n, w in enumerate(want, 1)]


def test_ranked_lineups_come_in_the_order_of_the_exact_search(spark):
    exact = se.optimal_lineups(pool_df(spark, POOL_14), k=100).orderBy("rank").collect()
    players = pd.DataFrame([(i + 1, p, s, round(pts * 1e6)) for i, (_, p, s, pts) in enumerate(POOL_14)], columns=["player_id", "position", "salary", "units"])
    assert [(ids, units, salary) for ids, units, salary in co.RankedLineups(players)] == [(r.ids, r.units, r.salary) for r in exact]


def test_repairs_equal_trying_all_lineups(spark):
    draw = random.Random(9)
    valid = brute_force(POOL_14, 60000)
    broken = [(n, 1, draw.choice([-1, 3, 13]), [draw.choice([None, 99, *range(1, 15)]) for _ in range(draw.choice([8, 9, 9]))]) for n in range(25)]
    broken += [(100, 1, -1, None), (101, 1, -1, []), (102, 1, -1, [13, 12, 11, 9, 7, 6, 5, 3, 1]), (103, 2, -1, [1, 2]), (104, 3, -1, [1])]
    table = spark.createDataFrame(broken, "lineup_id bigint, slate_id bigint, scenario_id bigint, ids array<bigint>")
    pool = pool_df(spark, POOL_14).unionByName(pool_df(spark, POOL_14[:5], slate_id=2))
    got = {r.lineup_id: (r.kept, r.ids, r.points, r.salary) for r in co.repaired_lineups(table, pool).collect()}
    want = {}
    for lineup_id, slate_id, scenario, ids in broken:
        if slate_id == 1:
            shared = lambda lineup: len(set(ids or []) & set(lineup))
            kept, points, salary, lineup = min(
                ((shared(l), p, s, l) for p, s, l in valid if scenario not in l), key=lambda x: (-x[0], -x[1], x[2], x[3])
            )
            want[lineup_id] = (kept, lineup, points, salary)
    assert got == want and got[102][0] == 9


def test_repairs_are_dealt_to_all_tasks(spark):
    table = spark.createDataFrame([(1, 1, -1, [1, 2])], "lineup_id bigint, slate_id bigint, scenario_id bigint, ids array<bigint>")
    plan = co.repaired_lineups(table, pool_df(spark, POOL_14))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan, "lineups take few bytes, so Spark would put them all into one task"
