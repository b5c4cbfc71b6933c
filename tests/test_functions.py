"""Column functions on small rows with known answers, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterforge.functions import cells, draws, keys, scoring
from rosterforge.operators import listing, projections
from rosterforge.sources.pages import current_page_bodies
from rosterforge.sources.tables import read_crawl_pages


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("raw,expected", [
    ("  36.9\n", "36.9"),
    ("&nbsp;", ""),
    ("<b> Ja&#39;Quan </b>", "Ja'Quan"),
    ("\t$7,200 ", "$7,200"),
    (None, None),
])
def test_clean_cell(spark, raw, expected):
    assert one(spark, cells.clean_cell(F.col("s")), raw) == expected


@pytest.mark.parametrize("raw,expected", [("$7,200", 7200.0), ("5.12", 5.12), ("", None), ("1,2", None), ("12d", None), ("-3", -3.0)])
def test_parse_money(spark, raw, expected):
    assert one(spark, cells.parse_money(F.col("s")), raw) == expected


@pytest.mark.parametrize("raw,expected", [("22:30", 22.5), ("0:00", 0.0), ("7:05", 7 + 5 / 60), ("MP", None), ("22", None)])
def test_parse_minutes(spark, raw, expected):
    got = one(spark, cells.parse_minutes(F.col("s")), raw)
    assert (got is None and expected is None) or abs(got - expected) < 1e-12


def test_gamelog_url(spark):
    assert one(spark, keys.gamelog_url(F.col("s"), 2019), "/players/x/abc01.html") == "https://hoopstats.example/players/x/abc01/gamelog/2019"


def test_model_projection_known_answer(spark):
    df = spark.createDataFrame([(32.0, 0.75, 0.25, 0.2, 0.05, 0.05, 0.1)],
                               "m double, pts_rate double, reb_rate double, ast_rate double, blk_rate double, stl_rate double, tov_rate double")
    assert abs(df.select(scoring.model_projection("m")).first()[0] - 49.6) < 1e-9


@pytest.mark.parametrize("values,expected", [((40.0, 0.0, 44.0), 42.0), ((0.0, 0.0, 0.0), 0.0), ((-2.0, 0.0, 6.0), 2.0)])
def test_consensus(spark, values, expected):
    df = spark.createDataFrame([values], "a double, b double, c double")
    assert df.select(scoring.consensus_projection("a", "b", "c")).first()[0] == expected


def test_value_points(spark):
    df = spark.createDataFrame([(8000, 5.25)], "s int, p double")
    assert df.select(scoring.value_to_points("s", "p")).first()[0] == 42.0


def test_rates_are_ratio_of_totals(spark):
    games = spark.createDataFrame(
        [("/p/a.html", 2019, 0, True, 1350, 20, 6, 5, 1, 2, 3),
         ("/p/a.html", 2019, 1, False, None, None, None, None, None, None, None),
         ("/p/a.html", 2019, 2, True, 1050, 10, 4, 3, 1, 0, 1),
         ("/p/z.html", 2019, 0, True, 0, 0, 0, 0, 0, 0, 0)],
        "profile_url string, season int, row_no bigint, played boolean, seconds bigint, pts int, reb int, ast int, blk int, stl int, tov int",
    )
    rates = {r["profile_url"]: r for r in projections.per_minute_rates(games).collect()}
    a = rates["/p/a.html"]
    assert (a["games"], a["minutes"]) == (2, 40.0)
    assert [a[f"{s}_rate"] for s in ("pts", "reb", "ast", "blk", "stl", "tov")] == [0.75, 0.25, 0.2, 0.05, 0.05, 0.1]
    assert rates["/p/z.html"]["pts_rate"] == 0.0


def test_ruled_out_only_capital_o(spark):
    df = spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, "b", "GTD"), (1, 3, "c", "o"), (1, 4, "d", "O"), (1, 5, "e", "")],
        "slate_id bigint, player_id bigint, nickname string, injury string",
    )
    assert sorted(r["player_id"] for r in listing.drop_ruled_out(df).collect()) == [1, 2, 3, 5]


def test_keep_projected_drops_nan_zero_negative(spark):
    df = spark.createDataFrame(
        [(1, 1, "a", "PG", 5000, 0.1), (1, 2, "b", "PG", 5000, 0.0), (1, 3, "c", "PG", 5000, -1.0),
         (1, 4, "d", "PG", 5000, float("nan")), (1, 5, "e", "PG", 5000, None)],
        "slate_id bigint, player_id bigint, nickname string, position string, salary int, projected double",
    )
    assert [r["player_id"] for r in projections.keep_projected(df).collect()] == [1]
    assert sorted(r["player_id"] for r in projections.rejected_players(df).collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize("kind", keys.KINDS)
def test_each_page_kind_has_its_own_filter(spark, small_dir, kind):
    pages = read_crawl_pages(spark, small_dir)
    named = pages.select("page_id", keys.page_kind("url").alias("kind")).where(F.col("kind") == kind)
    filtered = pages.where(keys.is_kind("url", kind))
    assert sorted(r[0] for r in named.select("page_id").collect()) == sorted(r.page_id for r in filtered.select("page_id").collect())


def test_feed_address_is_filtered_in_the_scan(spark, small_dir, capsys):
    current_page_bodies(read_crawl_pages(spark, small_dir), "primary_feed").explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2 and all("EqualTo(url," in line for line in pushed)


@pytest.mark.parametrize("last", [3, "PG"])
def test_draws_in_numpy_are_those_of_spark(spark, last):
    rows = spark.range(-3, 50).select(F.col("id").alias("attempt"), F.lit(7).cast("long").alias("slate_id"))
    found = rows.select(
        "attempt", draws.draw_key(11, "cross", "slate_id").alias("key"),
        draws.uniform(11, "cross", "slate_id", "attempt", F.lit(last)).alias("draw"),
    ).toPandas()
    hashes = draws.with_key(draws.with_key(found["key"].to_numpy().astype("uint64"), found["attempt"].to_numpy()), last)
    assert draws.uniforms(hashes).tolist() == found["draw"].tolist()
