"""Saved lineups: rules, ranking and reports on a pool with known answers."""

from __future__ import annotations

import pytest

from rosterforge.operators import lineups
from tests.test_search import POOL_14, pool_df

GROUP = ("slate_id", "scenario_id")
# 310.5 points for a salary of 59,000.
BEST = [1, 3, 5, 6, 7, 9, 11, 12, 13]


def scored(spark, rows):
    """Evaluated lineups from (lineup_id, scenario_id, ids)."""
    saved = spark.createDataFrame(
        [(n, 1, scenario, 0, ids) for n, scenario, ids in rows],
        "lineup_id bigint, slate_id bigint, scenario_id bigint, generation int, ids array<bigint>",
    )
    return lineups.evaluate(saved, lineups.pool_lookup(pool_df(spark, POOL_14)))


@pytest.mark.parametrize("ids,scenario,reason", [
    (BEST, -1, None),
    (None, -1, "size"),
    (BEST[:8], -1, "size"),
    (BEST[:8] + [None], -1, "null"),
    ([1, 1] + BEST[2:], -1, "repeat"),
    (BEST[:8] + [99], -1, "not_in_pool"),
    (BEST, 13, "not_in_pool"),
    (BEST[2:4] + BEST[:2] + BEST[4:], -1, "position"),
    ([1, 2, 4, 5, 7, 8, 10, 11, 13], -1, "cap"),
])
def test_first_broken_rule(spark, ids, scenario, reason):
    assert scored(spark, [(1, scenario, ids)]).first()["reason"] == reason


def test_ranking_survivors_and_distinct_lineups(spark):
    swapped = [3, 1] + BEST[2:]
    second = [2, 3, 5, 6, 7, 9, 11, 12, 13]  # 295 points
    ranked = lineups.rank_lineups(scored(spark, [(4, -1, second), (3, -1, BEST), (2, -1, swapped), (1, -1, BEST)]), GROUP)
    rows = ranked.orderBy("rank").collect()
    assert [(r.lineup_id, r.points, r.salary) for r in rows] == [(1, 310.5, 59000), (3, 310.5, 59000), (2, 310.5, 59000), (4, 295.0, 56000)]
    # A quarter of ten is rounded up to three.
    sizes = spark.createDataFrame([(1, -1, 10)], "slate_id bigint, scenario_id bigint, size int")
    assert {r.lineup_id for r in lineups.select_survivors(ranked, sizes, GROUP).collect()} == {1, 2, 3}
    distinct = lineups.top_distinct(ranked, GROUP).orderBy("rank").collect()
    assert [(r["rank"], r.canonical, r.copies) for r in distinct] == [(1, BEST, 3), (2, second, 1)]


def test_best_lineup_comes_from_the_last_generation(spark):
    report = spark.createDataFrame(
        [(1, 7, 1, 300.0), (1, 8, 1, 290.0), (1, 8, 2, 280.0), (2, 3, 1, 250.0)], "slate_id bigint, generation int, rank int, points double"
    )
    assert sorted(r.points for r in lineups.best_lineup(report, ("slate_id",)).collect()) == [250.0, 290.0]
