"""The learned projection and the spread of lineup scores, over made-up games."""

from __future__ import annotations

import datetime
import itertools
import random
import statistics

import pytest

from rosterforge.operators import spread

GAMES = "profile_url string, season int, row_no bigint, game_date date, actual double"


def made_up_games(players: int = 12) -> list[tuple]:
    draw = random.Random(3)
    rows = []
    for p in range(players):
        level = draw.uniform(10, 60)
        for season in (2018, 2019):
            start = datetime.date(season - 1, 10, 20)
            # The last player has a first season only in 2019.
            if season == 2019 or p < players - 1:
                rows += [(f"/p{p}", season, n, start + datetime.timedelta(3 * n), round(draw.gauss(level, 8), 1)) for n in range(30)]
    return rows


def test_score_ranges_equal_all_combinations(spark):
    draw = random.Random(8)
    slate = datetime.date(2019, 1, 20)
    games = [(f"/p{p}", 2019, n, slate + datetime.timedelta(n - 5), draw.choice([0.0, 7.5, 12.3, 40.1, -1.0])) for p in range(4) for n in range(8)]
    players = [(1, p, f"/p{p}", slate, 20.123456789) for p in range(4)] + [(1, 4, None, slate, 11.1), (1, 5, "/none", slate, 5.05), (2, 0, "/p0", None, 33.3)]
    got = {
        (r.slate_id, r["rank"]): r
        for r in spread.score_ranges(
            spark.createDataFrame([(1, 1, [0, 1, 2, 3, 4]), (1, 2, [4, 5]), (2, 1, [0])], "slate_id bigint, rank int, ids array<bigint>"),
            spark.createDataFrame(players, "slate_id bigint, player_id bigint, profile_url string, slate_date date, projected double"),
            spark.createDataFrame(games, GAMES),
        ).collect()
    }
    earlier = [[g[4] for g in games if g[0] == f"/p{p}" and g[3] < slate] for p in range(4)]
    sums = [round(sum(c) + 11.1, 6) for c in itertools.product(*earlier)]
    row = got[1, 1]
    assert row["mean"] == pytest.approx(statistics.mean(sums)) and row["stddev"] == pytest.approx(statistics.pstdev(sums))
    for name, q in spread.QUANTILES.items():
        value = round(row[name], 6)
        assert sum(s < value for s in sums) / len(sums) <= q + 1e-6 and sum(s <= value for s in sums) / len(sums) >= q - 1e-6
    for key, fixed in (((1, 2), 16.15), ((2, 1), 33.3)):
        assert [got[key][c] for c in ("mean", "stddev", "low", "middle", "high")] == pytest.approx([fixed, 0, fixed, fixed, fixed])


def test_lineups_are_dealt_to_every_task_whatever_their_size(spark):
    ranges = spread.score_ranges(
        spark.range(200).selectExpr("id AS slate_id", "1 AS rank", "array(0L) AS ids"),
        spark.range(200).selectExpr("id AS slate_id", "0L AS player_id", "'/p' AS profile_url", "DATE'2019-01-20' AS slate_date", "1.5D AS projected"),
        spark.createDataFrame([], GAMES),
    )
    assert "RepartitionByExpression [slate_id" in ranges._jdf.queryExecution().optimizedPlan().toString()
