"""CSV exports: each file is bound by its own header, and cells come back as written."""

from __future__ import annotations

import datetime

from rosterforge.sources.tables import read_csv_feed, read_slate_csv


def test_slate_files_with_different_columns(spark, tmp_path):
    # Made-up players; the second file has another column order, a further column and a cell with a line break.
    (tmp_path / "players-2019-01-12-30882.csv").write_text("Salary,Id,Nickname,Team\n5000,30882-77,Made Up,AAA\n")
    (tmp_path / "players 100%-30901.csv").write_text('Nickname,Games,Injury Details,Id,Salary\n" Made, ""Up""",4,"knee\nand \\ ankle",78,5100\n,,,79,\n')
    (tmp_path / "long-1.csv").write_text("Id,Injury Details\n80," + "x" * 200_000)
    rows = {r.player_id: r for r in read_slate_csv(spark, f"file://{tmp_path}").collect()}
    assert len(rows) == 4 and len(rows[80].injury_details) == 200_000
    assert (rows[77].slate_id, rows[77].slate_date, rows[77].nickname, rows[77].salary, rows[77].team) == (30882, datetime.date(2019, 1, 12), "Made Up", 5000, "AAA")
    assert (rows[78].slate_id, rows[78].slate_date, rows[78].nickname, rows[78].salary) == (30901, None, ' Made, "Up"', 5100)
    assert rows[78].injury_details == "knee\nand \\ ankle" and rows[78].team is None
    assert rows[79].nickname is None and rows[79].salary is None


def test_a_file_without_a_number_takes_the_given_slate(spark, tmp_path):
    (tmp_path / "players.csv").write_text("\ufeffId,Salary\n77,5000\n", encoding="utf-8")
    (tmp_path / "players-6.csv").write_text("Salary,Id\n5000,78\n")
    (tmp_path / "players-9.csv").write_text("")
    rows = read_slate_csv(spark, f"file://{tmp_path}", slate_id=5).collect()
    assert {(r.slate_id, r.player_id) for r in rows} == {(5, 77), (6, 78)}


def test_csv_feed_files_with_different_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name,Fantasy Points\nMade Up,31.5\n")
    (tmp_path / "b.csv").write_text("Fantasy Points,Salary,Name\nn/a,4000,Other\n")
    rows = sorted(read_csv_feed(spark, f"file://{tmp_path}", slate_id=3).collect())
    assert [(r.slate_id, r.name, r.salary, r.points) for r in rows] == [(3, "Made Up", None, 31.5), (3, "Other", 4000, None)]
