"""What was known before a date, real scores and feed movement, against plain loops over made-up rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from rosterforge.functions.scoring import SCORING_WEIGHTS
from rosterforge.operators import feeds, lineups, projections, teams
from rosterforge.operators.asof import totals_before
from rosterforge.plans import players

STATS = ("pts", "reb", "ast", "stl", "blk", "tov")


def day(n: int) -> datetime.date:
    return datetime.date(2019, 1, 1) + datetime.timedelta(n)


def test_totals_before_equal_a_plain_loop(spark):
    draw = random.Random(1)
    events = [(draw.choice(["a", "b", None]), draw.choice([None, *map(day, range(12))]), draw.choice([None, 1, 2, 3])) for _ in range(120)]
    asked = [(k, d) for k in ("a", "b", "c", None) for d in (None, *map(day, (0, 3, 3, 7, 20)))]
    got = totals_before(spark.createDataFrame(asked, "k string, d date"), spark.createDataFrame(events, "k string, d date, v int"), "k", "d", ("v",))
    want = set()
    for k, d in asked:
        if k and d:
            found = [v for ek, ed, v in events if ek == k and ed is not None and ed < d]
            known = [v for v in found if v is not None]
            want.add((k, d, len(found), sum(known), len(known)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_matchups_count_earlier_games_of_all_the_teams_codes(spark):
    # The team NEW was called OLD in the stats; the game of the slate's own day doesn't count.
    games = [("OLD", 2019, day(1), 100), ("NEW", 2019, day(2), 110), ("NEW", 2019, day(5), 500), ("NEW", 2018, day(0), 900), ("OTH", 2019, day(1), 50)]
    stats = "stats_abbr string, season int, game_date date, opp_pts int"
    latest = spark.createDataFrame(games, stats).select(
        "*", *[F.lit(v).cast("int").alias(f"opp_{s}") for s, v in (("reb", 10), ("ast", 10), ("stl", 2), ("blk", None), ("tov", 4))]
    )
    names = spark.createDataFrame([("N", "T", "OLD"), ("N", "T", "NEW"), ("N", "T", "NEW"), ("O", "X", "OTH")], "team_name string, slate_abbr string, stats_abbr string")
    players = spark.createDataFrame(
        [(1, 1, "a", "T", day(5)), (1, 2, "b", "t", day(5)), (1, 3, "c", None, day(5)), (2, 1, "a", "T", None), (3, 1, "a", "X", day(1))],
        "slate_id bigint, player_id bigint, nickname string, opponent string, slate_date date",
    )
    got = {(r.slate_id, r.player_id): r for r in teams.opponent_matchups(players, latest, names, 2019).collect()}
    assert len(got) == 5 and {k: r.games for k, r in got.items()} == {(1, 1): 2, (1, 2): 0, (1, 3): 0, (2, 1): 0, (3, 1): 0}
    first = got[1, 1]
    assert (first.pts_allowed, first.reb_allowed, first.blk_allowed, first.fantasy_allowed) == (105.0, 10.0, None, None)
    assert got[1, 2].pts_allowed is None
    full = teams.opponent_matchups(players, latest.withColumn("opp_blk", F.lit(1)), names, 2019).where("games = 2").first()
    assert full.fantasy_allowed == pytest.approx(105 + 12 + 15 + 3 + 6 - 4)


def test_backtest_sees_earlier_games_only(spark):
    draw = random.Random(5)
    games = [(f"/p{p}", d, day(d) if d else None, draw.choice([0, 600, 1500]), *[draw.choice([None, 0, 3, 8]) for _ in STATS]) for p in range(4) for d in range(8)]
    games.append(("/p0", 99, day(3), 600, 50, 1, 1, 1, 1, 1))
    table = spark.createDataFrame(games, "profile_url string, row_no bigint, game_date date, seconds int, " + ", ".join(f"{s} int" for s in STATS))
    players = [(s, p, f"/p{p}", day(s)) for s in (1, 3, 6, 40) for p in range(5)]
    asked = spark.createDataFrame(players, "slate_id bigint, player_id bigint, profile_url string, slate_date date")
    score = lambda g: sum(SCORING_WEIGHTS[s] * (v or 0) for s, v in zip(STATS, g[4:]))
    rates, actual = {}, {}
    for s, p, url, date in players:
        before = [g for g in games if g[0] == url and g[2] and g[2] < date]
        minutes = sum(g[3] for g in before) / 60
        rates[s, p] = [sum(g[4 + i] or 0 for g in before) / minutes if minutes else 0.0 for i in range(6)]
        same = [g for g in games if g[0] == url and g[2] == date]
        if same:
            actual[s, p] = score(max(same, key=lambda g: g[1]))
    got = {(r.slate_id, r.player_id): [r[f"{s}_rate"] for s in STATS] for r in projections.rates_before(asked, table).collect()}
    assert {k: pytest.approx(v) for k, v in rates.items()} == got
    scored = projections.actual_scores(asked, table)
    assert {(r.slate_id, r.player_id): pytest.approx(r.actual) for r in scored.collect()} == actual and len(actual) == 12

    fixed = asked.select("slate_id", "player_id", F.when(F.col("player_id") == 0, float("nan")).when(F.col("player_id") == 1, 0.0).otherwise(20.0).alias("p"))
    errors = {r.slate_id: r for r in projections.projection_errors(projections.compare_projections(scored, {"fixed": (fixed, "p")})).collect()}
    for slate in (1, 3, 6):
        missed = [20 - v for (s, p), v in actual.items() if s == slate and p > 1]
        assert errors[slate].players == 2 and errors[slate].mean_error == pytest.approx(sum(missed) / 2)
        assert errors[slate].mean_abs_error == pytest.approx(sum(map(abs, missed)) / 2)


def test_feed_movement_does_not_depend_on_the_stored_order(spark):
    at = lambda h: datetime.datetime(2019, 1, 12, h)
    # slate, page, time, current, row, name, points: pages 4 and 5 were fetched at the same time.
    rows = [
        (1, 9, at(8), False, 0, "A", 30.0), (1, 3, at(10), False, 0, "A", 20.0), (1, 3, at(10), False, 5, "A", 99.0), (1, 4, at(12), False, 0, "A", 25.0),
        (1, 5, at(12), True, 1, "A", 26.0), (1, 9, at(8), False, 1, "a", 10.0), (1, 5, at(12), True, 2, "B", None), (1, 3, at(10), False, 2, "B", 12.0),
        (1, 4, at(12), False, 3, "C", None), (1, 4, at(12), False, 4, "C", 5.0), (None, 7, at(1), True, 0, "A", float("nan")), (None, 8, at(2), True, 0, "A", 1.5),
    ]
    want = {
        (1, "A"): (4, 30.0, 26.0, -4.0, 20.0, 30.0, True), (1, "a"): (1, 10.0, 10.0, 0.0, 10.0, 10.0, False),
        (1, "B"): (1, 12.0, 12.0, 0.0, 12.0, 12.0, True), (None, "A"): (1, 1.5, 1.5, 0.0, 1.5, 1.5, True),
    }
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        listed = spark.createDataFrame(rows, "slate_id bigint, page_id bigint, fetched_at timestamp, current boolean, row_no bigint, name string, points double")
        assert {(r.slate_id, r.name): tuple(r)[2:] for r in feeds.projection_movement(listed).collect()} == want


def test_exposure_counts_repeated_lineups(spark):
    report = spark.createDataFrame([(1, 5, [1, 2]), (1, 5, [2, 1]), (1, 5, [1, 3]), (2, 5, [1, 2])], "slate_id bigint, generation int, ids array<bigint>")
    pool = spark.createDataFrame([(s, p, "same name") for s in (1, 2) for p in (1, 2, 3, 4)], "slate_id bigint, player_id bigint, nickname string")
    got = {(r.slate_id, r.player_id): (r.lineups, r.share) for r in lineups.exposure(report, pool, ("slate_id", "generation")).collect()}
    assert got == {(1, 1): (3, 1.0), (1, 2): (2, 2 / 3), (1, 3): (1, 1 / 3), (2, 1): (1, 1.0), (2, 2): (1, 1.0)}


def test_aliases_are_suggested_for_other_spellings(spark):
    # Made-up names; the accent of the second feed name is a mark of its own.
    unmatched = spark.createDataFrame(
        [(1, 1, "csv", "José O'Neal Jr.", None), (1, 2, "csv", "Twin", "x"), (1, 3, "csv", "Nobody", None), (1, 4, "csv", "...", None), (1, 5, "value", "Twin", None)],
        "slate_id bigint, player_id bigint, feed string, nickname string, alias string",
    )
    names = spark.createDataFrame(
        [("csv", 1, "JOSE ONEAL"), ("csv", 1, "José O-Neal III"), ("csv", 1, "JOSE ONEAL"), ("csv", 1, "twin"), ("csv", 2, "Nobody"), ("csv", 1, "!"), ("value", 1, "T.W.I.N."), ("csv", 1, None)],
        "feed string, slate_id bigint, name string",
    )
    def suggested(nicknames):
        listed = spark.createDataFrame([(1, n) for n in nicknames], "slate_id bigint, nickname string")
        return {(r.player_id, r.feed): (r.candidates, r.suggested) for r in feeds.suggest_aliases(unmatched, names, listed).collect()}
    everyone = ["José O'Neal Jr.", "Twin", "Nobody", "..."]
    assert suggested(everyone) == {
        (1, "csv"): (["JOSE ONEAL", "José O-Neal III"], None), (2, "csv"): (["twin"], "twin"), (5, "value"): (["T.W.I.N."], "T.W.I.N."),
    }
    assert suggested([*everyone, "TWIN Jr"])[2, "csv"] == (["twin"], None)


def test_lineups_never_beat_hindsight(spark, odd_dir):
    from rosterforge.plans import search

    rows = search.lineup_backtest(spark, odd_dir).collect()
    best = {r.slate_id: r.ids for r in search.optimal_lineups(spark, odd_dir, 1).collect()}
    assert rows and all(r.actual <= r.hindsight + 1e-6 and len(r.ids) == 9 and r.projected > 0 for r in rows)
    assert all(r.ids == best[r.slate_id] for r in rows if r.source == "primary")


def test_a_pool_is_built_with_one_extraction_of_the_pages(spark, small_dir, tmp_path, monkeypatch):
    reading, write = [], players.sinks.write_table

    def recorded(df, path, *args):
        if any("crawl_pages" in file for file in df.inputFiles()):
            reading.append(path)
        return write(df, path, *args)

    monkeypatch.setattr(players.sinks, "write_table", recorded)
    players.build_pool(players.Inputs(spark, small_dir), f"file://{tmp_path}/pool")
    assert len(reading) == 1
