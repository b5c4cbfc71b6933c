"""Lineup search: exact k-best against brute force, and evolution properties."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from rosterforge.operators import search as se
from rosterforge.operators.lineups import SPEC
from rosterforge.plans import search as plans

# A 14-player pool with known answers (points and salaries are made up).
POOL_14 = [
    ("pg_a", "PG", 10000, 52.0), ("pg_b", "PG", 7000, 36.5), ("pg_c", "PG", 4000, 22.0),
    ("sg_a", "SG", 9000, 44.0), ("sg_b", "SG", 6000, 33.0), ("sg_c", "SG", 3500, 17.5),
    ("sf_a", "SF", 11000, 58.0), ("sf_b", "SF", 6500, 30.0), ("sf_c", "SF", 4500, 25.5),
    ("pf_a", "PF", 8500, 41.0), ("pf_b", "PF", 5500, 29.0), ("pf_c", "PF", 4000, 19.0),
    ("c_a", "C", 10500, 54.5), ("c_b", "C", 5000, 27.0),
]


def pool_df(spark, players, slate_id=1):
    rows = [(slate_id, i + 1, name, pos, sal, pts) for i, (name, pos, sal, pts) in enumerate(players)]
    return spark.createDataFrame(
        rows, "slate_id bigint, player_id bigint, nickname string, position string, salary int, projected double"
    )


def brute_force(players, cap):
    """Every valid lineup as (points, salary, ids) sorted by the ranking order."""
    ids = {p: [i + 1 for i, x in enumerate(players) if x[1] == p] for p, _ in SPEC}
    by_id = {i + 1: x for i, x in enumerate(players)}
    choices = [list(itertools.combinations(ids[p], n)) for p, n in SPEC]
    out = []
    for combo in itertools.product(*choices):
        lineup = [i for part in combo for i in part]
        salary = sum(by_id[i][2] for i in lineup)
        if salary <= cap:
            units = sum(round(by_id[i][3] * 1e6) for i in lineup)
            out.append((-units, salary, lineup))
    out.sort()
    return [(-u / 1e6, s, ids_) for u, s, ids_ in out]


def test_known_pool_best_lineups(spark):
    pool = pool_df(spark, POOL_14)
    got = se.optimal_lineups(pool, ("slate_id",), k=100, cap=60000).orderBy("rank").collect()
    assert len(got) == 73
    assert (got[0]["points"], got[0]["salary"]) == (310.5, 59000)
    assert [(r["points"], r["salary"]) for r in got[1:4]] == [(309.5, 59000), (309.5, 59500), (309.5, 60000)]
    names = {i + 1: p[0] for i, p in enumerate(POOL_14)}
    assert [names[i] for i in got[0]["ids"]] == ["pg_a", "pg_c", "sg_b", "sg_c", "sf_a", "sf_c", "pf_b", "pf_c", "c_a"]
    assert sum(1 for r in got if r["salary"] == 60000) == 4


def test_a_slate_is_searched_in_one_pass_over_its_pool(spark):
    plan = se.optimal_lineups(pool_df(spark, POOL_14), k=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan, "partial lineups are not paired as rows of the session"


def test_infeasible_cap_gives_no_rows(spark):
    assert se.optimal_lineups(pool_df(spark, POOL_14), ("slate_id",), k=5, cap=45999).count() == 0
    assert se.optimal_lineups(pool_df(spark, POOL_14), ("slate_id",), k=5, cap=46000).count() == 1


def test_leave_one_out_known_pool(spark, tmp_path):
    found = plans.leave_one_out(pool_df(spark, POOL_14), f"file://{tmp_path}/loo")
    got = {r["excluded_id"]: (r["points"], r["salary"]) for r in found.collect()}
    names = {i + 1: p[0] for i, p in enumerate(POOL_14)}
    expected = {
        "pg_a": (307.0, 59000), "pg_c": (309.5, 59500), "sg_b": (308.5, 59500), "sg_c": (309.5, 59000),
        "sf_a": (309.0, 60000), "sf_c": (309.5, 60000), "pf_b": (309.5, 59500), "pf_c": (309.5, 60000),
        "c_a": (309.5, 59000),
    }
    assert {names[k]: v for k, v in got.items()} == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_k_best_equals_brute_force_on_random_pools(spark, seed):
    rng = random.Random(seed)
    players = []
    for pos, _ in SPEC:
        for j in range(rng.randint(2, 5)):
            # Coarse salaries and repeated points make ties that exercise the order.
            players.append((f"{pos}{j}", pos, rng.choice([4000, 5000, 6000, 7000, 9000]), rng.choice([20.0, 25.5, 30.0, 41.25])))
    k = 12
    got = se.optimal_lineups(pool_df(spark, players), ("slate_id",), k=k, cap=50000).orderBy("rank").collect()
    expected = brute_force(players, 50000)[:k]
    assert [(r["points"], r["salary"], list(r["ids"])) for r in got] == expected


def test_evolution_properties(spark, tmp_path):
    pool = pool_df(spark, POOL_14)
    groups = pool.select("slate_id").distinct().withColumn("scenario_id", F.lit(-1).cast("long"))
    out = f"file://{tmp_path}/evo"
    report = plans.evolve(pool, groups, out, size=60, generations=4, seed=7).collect()
    best = {}
    for r in report:
        assert r["salary"] <= 60000
        assert len(set(r["ids"])) == 9
        if r["rank"] == 1:
            best[r["generation"]] = r["points"]
    series = [best[g] for g in sorted(best)]
    assert series == sorted(series), "best points must not fall between generations"
    assert max(series) <= 310.5
    again = plans.evolve(pool, groups, f"file://{tmp_path}/evo2", size=60, generations=4, seed=7).collect()
    key = lambda r: (r["generation"], r["rank"])
    assert sorted((key(r), tuple(r["ids"])) for r in report) == sorted((key(r), tuple(r["ids"])) for r in again)


def test_groups_at_different_generations_advance_as_if_alone(spark, tmp_path):
    """A resumed search moves groups saved at different generations together.

    Each group's rows must be the ones it gets when resumed on its own.
    """
    pool = pool_df(spark, POOL_14, slate_id=1).unionByName(pool_df(spark, POOL_14, slate_id=2))
    groups = pool.select("slate_id").distinct().withColumn("scenario_id", F.lit(-1).cast("long"))
    pools = se.group_pools(groups, se.slate_pools(pool))
    sampled = se.sample_lineups(pools, 40, seed=11, attempts=400)
    start = sampled.withColumn("generation", F.when(F.col("slate_id") == 1, F.lit(2)).otherwise(F.lit(4)))

    def rows(df):
        return sorted(
            (r["slate_id"], r["generation"], r["rank"], tuple(r["ids"]), r["points"], r["salary"]) for r in df.collect()
        )

    together = rows(plans.evolve(pool, groups, f"file://{tmp_path}/both", size=40, generations=6, seed=5, start=start))
    alone = []
    for slate in (1, 2):
        one = plans.evolve(
            pool, groups.where(F.col("slate_id") == slate), f"file://{tmp_path}/alone{slate}",
            size=40, generations=6, seed=5, start=start.where(F.col("slate_id") == slate),
        )
        alone += rows(one)
    assert together == sorted(alone)
    assert {(s, g) for s, g, *_ in together} == {(1, 3), (1, 4), (1, 5), (1, 6), (2, 5), (2, 6)}


@pytest.mark.parametrize("size", [10, 40])
def test_a_slate_with_one_valid_lineup_is_kept_or_recorded(spark, tmp_path, size):
    pool = pool_df(spark, POOL_14, slate_id=1).unionByName(pool_df(spark, POOL_14[:5], slate_id=2))
    groups = pool.select("slate_id").distinct().withColumn("scenario_id", F.lit(-1).cast("long"))
    out = f"file://{tmp_path}/evo"
    report = plans.evolve(pool, groups, out, size=size, generations=2, seed=3, cap=46000).collect()
    assert all(r["slate_id"] == 1 and r["salary"] == 46000 for r in report)
    short = {r["slate_id"]: r["lineups"] for r in spark.read.parquet(f"{out}/short").where("generation is null").collect()}
    assert short[2] == 0, "a slate without a lineup is recorded"
    assert report or short.get(1) == 0


def test_a_stopped_search_ends_like_an_unbroken_one(spark, tmp_path, monkeypatch):
    pool = pool_df(spark, POOL_14)
    groups = pool.select("slate_id").withColumn("scenario_id", F.lit(-1).cast("long"))

    def search(folder, **settings):
        report = plans.evolve(pool, groups, f"file://{tmp_path}/{folder}", **{"size": 60, "generations": 5, "seed": 7} | settings)
        return sorted((r.generation, r["rank"], tuple(r.ids), r.points, r.salary) for r in report.collect())

    whole = search("whole")
    write = plans.sinks.write_table

    def stop_at_the_report_of_generation_3(df, path, *args):
        written = write(df, path, *args)
        if "report/step=00002" in path:
            # What a killed driver leaves: data files, but not the mark of a finished write.
            (tmp_path / path.removeprefix(f"file://{tmp_path}/") / "_SUCCESS").unlink()
            raise KeyboardInterrupt
        return written

    monkeypatch.setattr(plans.sinks, "write_table", stop_at_the_report_of_generation_3)
    with pytest.raises(KeyboardInterrupt):
        search("stopped")
    written = []
    monkeypatch.setattr(plans.sinks, "write_table", lambda df, path, *args: written.append(path) or write(df, path, *args))
    assert search("stopped") == whole
    assert not [p for p in written if "population/step=00002" in p], "the complete population is not bred again"
    assert sum("report/" in p for p in written) == 3
    with pytest.raises(ValueError, match="other settings"):
        search("stopped", seed=8)


@pytest.mark.parametrize("saved", [False, True])
def test_a_search_in_one_step_reports_what_single_steps_do(spark, tmp_path, saved):
    pool = pool_df(spark, POOL_14, slate_id=1).unionByName(pool_df(spark, POOL_14, slate_id=2))
    groups = pool.select("slate_id").distinct().withColumn("scenario_id", F.lit(-1).cast("long"))
    start = None
    if saved:
        sampled = se.sample_lineups(se.group_pools(groups, se.slate_pools(pool)), 120, seed=11, attempts=4000)
        start = sampled.withColumn("generation", F.when(F.col("slate_id") == 1, F.lit(2)).otherwise(F.lit(4)))

    def search(folder, **settings):
        report = plans.evolve(pool, groups, f"file://{tmp_path}/{folder}", size=120, generations=6, seed=7, start=start, **settings)
        return sorted((r.slate_id, r.generation, r["rank"], tuple(r.ids), r.points, r.salary) for r in report.collect())

    assert search("once", at_once=True) == search("single")
    assert len(list((tmp_path / "once/population").iterdir())) == 2


def test_a_generation_is_filled_though_few_children_are_valid(spark):
    groups = spark.createDataFrame([(1, -1)], "slate_id bigint, scenario_id bigint")
    pools = se.group_pools(groups, se.slate_pools(pool_df(spark, POOL_14)))
    # At this cap only the cheapest lineup is valid, and about one child in sixteen still is that lineup.
    only = se.optimal_lineups(pool_df(spark, POOL_14), k=1, cap=46000).select("ids", "units", "points", "salary")
    start = groups.crossJoin(only).crossJoin(spark.range(1, 21).withColumnRenamed("id", "lineup_no")).withColumn("generation", F.lit(1))
    bred = se.next_generation(start, pools, size=20, survival=0.25, mutation=0.4, inversion=0.0, seed=3, cap=46000).collect()
    assert sorted(r["rank"] for r in bred) == list(range(1, 21))
    assert {(tuple(sorted(r.ids)), r.generation) for r in bred} == {(tuple(sorted(only.first().ids)), 2)}
