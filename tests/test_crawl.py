"""Accounting for stored pages: a rerun over new fetches equals a full run."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterforge.config import EXTRACT_TASKS_KEY
from rosterforge.functions import cells
from rosterforge.plans.context import Inputs
from rosterforge.sources import extract, pages
from tests.helpers import rows_of


def test_each_page_is_cleaned_once(spark, small_dir):
    crawled = Inputs(spark, small_dir).crawl_pages
    for extractor in (extract.extract_player_games, extract.extract_team_games, extract.extract_directory):
        plan = extractor(crawled)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("<!--") == 1


def test_a_stat_is_taken_from_its_own_cell(spark):
    # Made-up row: the attribute also stands in a header cell, in text and in an unclosed cell.
    row = '<tr><th data-stat="pts">PTS</th>data-stat="pts"<td class="x" data-stat="pts" id="a">7</td><td data-stat="pts">8</td><td data-stat="ast">9'
    found = spark.createDataFrame([(row,)], "row string").select(
        *[cells.attr_cell("row", "td", "data-stat", s) for s in ("pts", "ast", "reb")],
        *[cells.has_attr_cell("row", "td", "data-stat", s) for s in ("pts", "ast", "reb")],
    )
    assert tuple(found.first()) == ("7", "", "", True, True, False)


def test_pages_are_dealt_to_every_task_whatever_their_size(spark, small_dir):
    set_before = spark.conf.get(EXTRACT_TASKS_KEY)
    spark.conf.unset(EXTRACT_TASKS_KEY)
    try:
        bodies = pages.current_page_bodies(Inputs(spark, small_dir).crawl_pages, "player_log")
        used = bodies.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(EXTRACT_TASKS_KEY, set_before)
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cells_of_a_row_by_their_stat():
    # Made-up row: the attribute also stands in a header cell and in text, one cell runs into the next, one is never closed.
    row = '<tr><th data-stat="pts">PTS</th>data-stat="pts"<td class="x" data-stat="pts" id="a">7</td><td data-stat="blk">1<td data-stat="stl">2</td><td data-stat="ast">9'
    assert extract.stat_cells(row, ["pts", "blk", "stl", "ast", "reb"]) == ["7", '1<td data-stat="stl">2', "2", "", None]


def test_rows_read_in_one_pass_have_the_cells_read_one_by_one():
    # Made-up rows: a game, one with other attributes, one without a stat, and a missed game.
    whole = '<tr id="pgl_basic.1"><th>1</th><td class="r" data-stat="mp">31:05</td><td class="r" data-stat="pts">12</td>\n<td>x</td><td data-stat="opp"><a href="/t">T</a></td>'
    rows = [whole, whole.replace('class="r"', 'csk="d<1"'), whole.replace('class="r"', 'id="dd"'), whole.replace(' data-stat="pts"', ""), '<tr><td data-stat="reason">Rest</td>']
    # Damage a cell at every place, as a page stored in part might.
    rows += [whole[:i] + bit + whole[i + 2:] for i in range(0, len(whole), 3) for bit in ("", "<td", "</td>", 'data-stat="pts"', "d")]
    stats = ["pts", "opp", "mp", "reb"]
    read = extract.CellReader(stats)
    assert [list(read(row)) for row in rows * 2] == [extract.stat_cells(row, stats) for row in rows * 2]
    assert len(read.layouts) <= extract.MOST_LAYOUTS


def test_only_the_pages_of_a_season_are_cut_up(spark, small_dir):
    inp = Inputs(spark, small_dir)
    assert rows_of(inp.season_games.collect()) == rows_of(inp.player_games.where(F.col("season") == inp.season).collect())
    plan = inp.season_games._jdf.queryExecution().optimizedPlan().toString()
    assert f"= {inp.season})" in plan[plan.index("MapInArrow"):], "other seasons are dropped before their pages are read"
