"""Typed tables out of the stored HTML pages.

Each layout is flat: take the container element, number its rows in page order
(``row_no``), then pick cells by attribute or position and clean and cast them.
Comments are removed first.  A page without the expected container gives no
rows, and a cell that is missing or does not parse gives NULL.  Each page is a
row of its own, so the work spreads over as many tasks as there are pages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterforge.functions import keys
from rosterforge.functions.cells import (
    clean_cell,
    decode_entities,
    link_href,
    link_text,
    minute_seconds,
    parse_double,
    parse_int,
    parse_money,
    strip_tags,
)
from rosterforge.sources.pages import current_page_bodies

_COMMENT = r"(?s)<!--.*?-->"
_TBODY = r"(?s)<tbody\b[^>]*>(.*?)</tbody>"
_TR = r"(?s)<tr\b[^>]*>(.*?)</tr>"
_TD = r"(?s)<td\b[^>]*>(.*?)</td>"

# Opening tags of the three stats-site tables.
PLAYER_TABLE_OPEN = r'<table\b[^>]*\bid="pgl_basic"[^>]*>'
TEAM_TABLE_OPEN = r'<table\b[^>]*\bid="tgl_basic"[^>]*>'
DIRECTORY_TABLE_OPEN = r'<table\b[^>]*\bid="players"[^>]*>'
PLAYER_TABLE = rf"(?s){PLAYER_TABLE_OPEN}(.*?)</table>"
TEAM_TABLE = rf"(?s){TEAM_TABLE_OPEN}(.*?)</table>"
DIRECTORY_TABLE = rf"(?s){DIRECTORY_TABLE_OPEN}(.*?)</table>"
PRIMARY_BODY = r'(?s)<tbody\b[^>]*\bclass="stat-table__body"[^>]*>(.*?)</tbody>'
VALUE_BODY = r'(?s)<tbody\b[^>]*\bid="fbody"[^>]*>(.*?)</tbody>'

# Container each page kind is expected to hold.
CONTAINERS = {
    "player_log": PLAYER_TABLE,
    "team_log": TEAM_TABLE,
    "directory": DIRECTORY_TABLE,
    "primary_feed": PRIMARY_BODY,
    "value_feed": VALUE_BODY,
}

# Box-score cells of a player game log, by data-stat, under our names.
PLAYER_STATS = (("pts", "pts"), ("trb", "reb"), ("ast", "ast"), ("stl", "stl"), ("blk", "blk"), ("tov", "tov"))
# Team game-log cells: six own stats, then the opponent's twins.
TEAM_STATS = PLAYER_STATS + tuple((f"opp_{src}", f"opp_{dst}") for src, dst in PLAYER_STATS)
# The ten primary-feed values that follow a player's link cell, in page order.
PRIMARY_FIELDS = ("points", "cost", "value", "minutes", "pts", "reb", "ast", "stl", "blk", "tov")


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def without_comments(html: Column | str) -> Column:
    h = F.col(html) if isinstance(html, str) else html
    return F.regexp_replace(h, _COMMENT, "")


# Opening tag and tag name of the kinds whose container is a table.
TABLE_CONTAINERS = {
    "player_log": PLAYER_TABLE_OPEN,
    "team_log": TEAM_TABLE_OPEN,
    "directory": DIRECTORY_TABLE_OPEN,
}


def has_container(html: Column, kind: str) -> Column:
    """Whether a page holds the container its kind expects (False for 'other')."""
    if kind in TABLE_CONTAINERS:
        return _container_bounds(html, TABLE_CONTAINERS[kind], "table")[2]
    pattern = CONTAINERS.get(kind)
    if pattern is None:
        return F.lit(False)
    return html.rlike(pattern)


def _after_open_tag(text: Column, at: Column) -> Column:
    """Position just after the ``>`` that closes the tag starting at ``at``."""
    return F.call_function("locate", F.lit(">"), text, at) + 1


def _container_bounds(html: Column, open_tag: str, tag: str) -> tuple[Column, Column, Column]:
    """Start and end of the first matching element's inner HTML, and whether it exists."""
    start = F.regexp_instr(html, _lit(open_tag))
    body = _after_open_tag(html, start)
    end = F.call_function("locate", F.lit(f"</{tag}>"), html, body)
    return body, end, (start > 0) & (end > 0)


_BODY_OPEN, _ROW_OPEN = re.compile(r"<tbody\b[^>]*>"), re.compile(r"<tr\b")
_LINK_HEADER = re.compile(r"(?s)<th\b[^>]*>(.*?)</th>")
# Rows of extracted text that are sent back at once.
ROWS_AT_ONCE = 5000


def _row_texts(html: str, table: re.Pattern) -> Iterator[str]:
    """The rows of a page's table: those of all its ``<tbody ...>...</tbody>`` parts, without the closing tags."""
    opened = table.search(html)
    end = html.find("</table>", opened.end()) if opened else -1
    if end < 0:
        return
    parts = html[opened.end():end].split("</tbody>")[:-1]
    inside = "".join([part[body.end():] for part in parts if (body := _BODY_OPEN.search(part))])
    for chunk in inside.split("</tr>")[:-1]:
        if row := _ROW_OPEN.search(chunk):
            yield chunk[row.start():]


@lru_cache(maxsize=10_000)
def _stat_of(tag: str) -> str | None:
    """The stat that an opening ``<td`` tag names; pages repeat the same few tags."""
    named = re.match(r'<td\b[^>]*?\bdata-stat="([^"]*)"', tag)
    return named[1] if named else None


def stat_cells(row: str, stats: Sequence[str]) -> list[str | None]:
    """Inner HTML of the first cell of each stat: None where a row has none, ``""`` where it is never closed."""
    found, pieces = {}, row.split("<td")
    for i, piece in enumerate(pieces[1:], 1):
        tag, _, rest = piece.partition(">")
        stat = _stat_of(f"<td{tag}")
        if stat is not None and stat not in found:
            text, end, _ = rest.partition("</td>")
            if not end:  # the cell goes on after the next opening tag
                text, end, _ = "<td".join(pieces[i:]).partition(">")[2].partition("</td>")
            found[stat] = text if end else ""
    return [found.get(stat) for stat in stats]


# Stats tables have a few kinds of rows, such as a game, a missed game and a repeated header.
MOST_LAYOUTS = 16


class CellReader:
    """``stat_cells`` for many rows: one pattern for each order of stats met takes a row's cells in a single pass.

    A row that fits no pattern, as one with an unclosed cell, is read by ``stat_cells``.
    """

    def __init__(self, stats: Sequence[str]):
        self.stats = stats
        self.layouts: dict[tuple[str | None, ...], tuple[re.Pattern, list[int]]] = {}

    def __call__(self, row: str) -> Sequence[str | None]:
        for pattern, groups in self.layouts.values():
            if found := pattern.match(row):
                return found.group(*groups)
        if len(self.layouts) < MOST_LAYOUTS:
            tags = [f"<td{piece.partition('>')[0]}" for piece in row.split("<td")[1:]]
            layout = tuple(map(_stat_of, tags))
            if layout not in self.layouts:
                self.layouts[layout] = self._pattern(layout, tags)
        return stat_cells(row, self.stats)

    def _pattern(self, layout: tuple[str | None, ...], tags: list[str]) -> tuple[re.Pattern, list[int]]:
        """A pattern for rows of closed cells that name these stats, and the group of each wanted one.

        Each cell is tried with the very tag met first, then with any that names its stat.
        """
        outside, inside = r"[^<]*+(?:<(?!td)[^<]*+)*+", r"[^<]*+(?:<(?!td|/td>)[^<]*+)*+"
        parts, groups = [outside], {}
        for stat, tag in zip(layout, tags):
            named = "" if stat is None else rf'(?<!\w)data-stat="{re.escape(stat)}"[^<>]*+'
            parts.append(rf'(?>{re.escape(tag)}>|<td\b[^d<>]*+(?:d(?!ata-stat=")[^d<>]*+)*+{named}>)')
            if stat in self.stats and stat not in groups:
                groups[stat] = len(groups) + 1
                parts.append(f"({inside})")
            else:
                parts.append(inside)
            parts.append(f"</td>{outside}")
        # The last group is never set, which stands for a stat that the row lacks.
        return re.compile("".join(parts) + r"\Z((?!))?"), [groups.get(stat, len(groups) + 1) for stat in self.stats]


def _table_rows(bodies: DataFrame, open_tag: str, keys: dict[str, Column], names: Sequence[str], read: Callable[[str], Sequence[str | None] | None]) -> DataFrame:
    """The wanted rows of each page's table: the page's ``keys``, ``row_no`` and the texts that ``read`` takes from a row.

    ``read`` gives None for a row that isn't wanted.  Pages are cut up in Python,
    whose string functions take a fraction of the time that regular expressions
    over whole pages take in SQL; cleaning and typing the texts is left to Spark.
    """
    source = bodies.select("page_id", *[key.alias(name) for name, key in keys.items()], without_comments("html").alias("html"))
    own = source.schema.fields[:-1]
    schema = T.StructType([*own, T.StructField("row_no", T.LongType()), *[T.StructField(name, T.StringType()) for name in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pages, numbers, texts = re.compile(open_tag), [], [], []

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            columns = [*batch.select(range(len(own))).take(pa.array(pages, pa.int64())).columns, pa.array(numbers, pa.int64())]
            columns += [pa.array(c, pa.string()) for c in (zip(*texts) if texts else [[]] * len(names))]
            for held in (pages, numbers, texts):
                held.clear()
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            for page, html in enumerate(batch.column("html")):
                wanted = [found for row in _row_texts(html.as_py() or "", table) if (found := read(row)) is not None]
                pages.extend([page] * len(wanted))
                numbers.extend(range(len(wanted)))
                texts.extend(wanted)
                if len(texts) >= ROWS_AT_ONCE:
                    yield rows(batch)
            yield rows(batch)

    return source.mapInArrow(run, schema)


def _stat_rows(bodies: DataFrame, open_tag: str, keys: dict[str, Column], row_tag: str, stats: Sequence[str]) -> DataFrame:
    """The rows of a stats table whose opening tag matches ``row_tag``, with a column ``cell_<stat>`` for each stat."""
    cells = CellReader(stats)

    def read(row: str) -> Sequence[str | None] | None:
        return cells(row) if re.match(row_tag, row) else None

    return _table_rows(bodies, open_tag, keys, [f"cell_{stat}" for stat in stats], read)


def _linked_header(row: str) -> tuple[str] | None:
    """A row's first header cell, if it holds a link."""
    header = _LINK_HEADER.search(row)
    return (header[1],) if header and re.search(r"<a\b", header[1]) else None


def _link_or_text(cell_html: Column) -> Column:
    return F.when(cell_html.rlike(r"<a\b"), clean_cell(link_text(cell_html))).otherwise(clean_cell(cell_html))


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def player_games_from_pages(bodies: DataFrame) -> DataFrame:
    """Game rows of player log pages (``page_id, url, html`` rows of that kind)."""
    keys_of_page = {"profile_url": keys.log_profile_url("url"), "season": keys.log_season("url")}
    stats = ["mp", "game_season", "opp_id", "date_game", *[src for src, _ in PLAYER_STATS]]
    rows = _stat_rows(bodies, PLAYER_TABLE_OPEN, keys_of_page, r'<tr\b[^>]*\bid="pgl_basic\.', stats)
    number = F.regexp_extract("cell_game_season", r"(?s)<strong\b[^>]*>(.*?)</strong>", 1)
    texts = rows.select(
        "page_id", "profile_url", "season", "row_no",
        F.coalesce(clean_cell(number) != "", F.lit(False)).alias("played"),
        clean_cell("cell_mp").alias("mp"),
        *[clean_cell(f"cell_{src}").alias(f"text_{dst}") for src, dst in PLAYER_STATS],
        _link_or_text(F.col("cell_opp_id")).alias("opponent"),
        _link_or_text(F.col("cell_date_game")).alias("date"),
    )
    games = texts.withColumns({dst: parse_int(f"text_{dst}") for _, dst in PLAYER_STATS})
    in_game = lambda value: F.when(F.col("played"), value)
    return games.select(
        "page_id",
        "profile_url",
        "season",
        "row_no",
        "played",
        in_game(F.col("mp")).alias("mp"),
        in_game(minute_seconds("mp")).alias("seconds"),
        *[in_game(F.col(dst)).alias(dst) for _, dst in PLAYER_STATS],
        "opponent",
        _iso_date(F.col("date")).alias("game_date"),
    ).select(
        "page_id", "profile_url", "season", "row_no", "played", "mp",
        (F.col("seconds") / F.lit(60.0)).alias("minutes"),
        "seconds", "pts", "reb", "ast", "stl", "blk", "tov", "opponent", "game_date",
    )


def team_games_from_pages(bodies: DataFrame) -> DataFrame:
    keys_of_page = {"stats_abbr": keys.team_abbr("url"), "season": keys.team_season("url")}
    stats = ["date_game", *[src for src, _ in TEAM_STATS]]
    rows = _stat_rows(bodies, TEAM_TABLE_OPEN, keys_of_page, r'<tr\b[^>]*\bid="[^"]*tgl_basic', stats)
    games = rows.select(
        "page_id", "stats_abbr", "season", "row_no", _link_or_text(F.col("cell_date_game")).alias("date"),
        *[clean_cell(f"cell_{src}").alias(f"text_{dst}") for src, dst in TEAM_STATS],
    )
    return games.select(
        "page_id",
        "stats_abbr",
        "season",
        "row_no",
        _iso_date(F.col("date")).alias("game_date"),
        *[parse_int(f"text_{dst}").alias(dst) for _, dst in TEAM_STATS],
    )


def directory_from_pages(bodies: DataFrame) -> DataFrame:
    keys_of_page = {"letter": keys.directory_letter("url"), "page": keys.directory_page("url")}
    entries = _table_rows(bodies, DIRECTORY_TABLE_OPEN, keys_of_page, ["th"], _linked_header)
    th = F.col("th")
    bold = th.rlike(r"(?s)<strong\b[^>]*>(?:(?!</strong>).)*<a\b")
    return entries.select(
        "page_id",
        "letter",
        "page",
        "row_no",
        decode_entities(strip_tags(link_text(th))).alias("name"),
        decode_entities(link_href(th)).alias("href"),
        bold.alias("bold"),
    )


_LINK_CELL = r"(?s)<span\b[^>]*>\s*<a\b"


def primary_feed_cells(bodies: DataFrame) -> DataFrame:
    """Primary-feed entries with the cleaned text of the ten following cells.

    Each ``tr/td/span/a`` link is an entry, numbered in page order; its values
    are the next ten ``td`` cells of the same row (NULL where missing).
    """
    html = without_comments("html")
    body = F.array_join(F.regexp_extract_all(html, _lit(PRIMARY_BODY), 1), "")
    rows = F.transform(F.regexp_extract_all(body, _lit(_TR), 1), lambda row: F.regexp_extract_all(row, _lit(_TD), 1))

    def entries(cells: Column) -> Column:
        positions = F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(cells), F.lit(1))),
            lambda i: F.coalesce(F.try_element_at(cells, i).rlike(_LINK_CELL), F.lit(False)),
        )
        return F.transform(
            positions,
            lambda i: F.struct(
                F.try_element_at(cells, i).alias("link"),
                F.transform(
                    F.sequence(F.lit(1), F.lit(len(PRIMARY_FIELDS))),
                    lambda j: clean_cell(F.try_element_at(cells, i + j)),
                ).alias("texts"),
            ),
        )

    exploded = bodies.select("page_id", "slate_id", F.posexplode(F.flatten(F.transform(rows, entries))).alias("row_no", "e"))
    return exploded.select(
        "page_id",
        "slate_id",
        F.col("row_no").cast("long").alias("row_no"),
        clean_cell(link_text(F.col("e.link"))).alias("name"),
        F.col("e.texts").alias("texts"),
    )


def primary_feed_from_cells(cells: DataFrame) -> DataFrame:
    return cells.select(
        "page_id",
        "slate_id",
        "row_no",
        "name",
        *[parse_money(F.col("texts")[i]).alias(name) for i, name in enumerate(PRIMARY_FIELDS)],
    )


def value_feed_cells(bodies: DataFrame) -> DataFrame:
    html = without_comments("html")
    body = F.array_join(F.regexp_extract_all(html, _lit(VALUE_BODY), 1), "")
    rows = F.filter(F.regexp_extract_all(body, _lit(_TR), 1), lambda r: r.rlike(r'<a\b[^>]*\btarget="blank"'))
    exploded = bodies.select("page_id", "slate_id", F.posexplode(rows).alias("row_no", "row"))
    row = F.col("row")
    link = F.regexp_extract(row, r'(?s)<a\b[^>]*\btarget="blank"[^>]*>(.*?)</a>', 1)
    fourth = F.try_element_at(F.regexp_extract_all(row, _lit(_TD), 1), F.lit(4))
    return exploded.select(
        "page_id",
        "slate_id",
        F.col("row_no").cast("long").alias("row_no"),
        clean_cell(link).alias("name"),
        clean_cell(fourth).alias("text"),
    )


def value_feed_from_cells(cells: DataFrame) -> DataFrame:
    return cells.select("page_id", "slate_id", "row_no", "name", parse_double("text").alias("points_per_k"))


PLAYER_GAME_COLUMNS = (
    "profile_url", "season", "row_no", "played", "mp", "minutes",
    "pts", "reb", "ast", "stl", "blk", "tov", "opponent",
)


def extract_player_games(pages: DataFrame, keep_seconds: bool = False, season: int | None = None) -> DataFrame:
    """Game rows of every current player game-log page; ``keep_seconds`` adds the exact playing time and the date.

    With ``season``, only that season's pages are cut up, which their addresses tell.
    """
    if season is not None:
        pages = pages.where(keys.log_season("url") == season)
    games = player_games_from_pages(current_page_bodies(pages, "player_log"))
    cols = PLAYER_GAME_COLUMNS + (("seconds", "game_date") if keep_seconds else ())
    return games.select(*cols)


TEAM_GAME_COLUMNS = ("stats_abbr", "season", "row_no", "game_date") + tuple(dst for _, dst in TEAM_STATS)
DIRECTORY_COLUMNS = ("letter", "page", "row_no", "name", "href", "bold")
PRIMARY_FEED_COLUMNS = ("slate_id", "row_no", "name") + PRIMARY_FIELDS
VALUE_FEED_COLUMNS = ("slate_id", "row_no", "name", "points_per_k")


def extract_team_games(pages: DataFrame) -> DataFrame:
    return team_games_from_pages(current_page_bodies(pages, "team_log")).select(*TEAM_GAME_COLUMNS)


def extract_directory(pages: DataFrame) -> DataFrame:
    return directory_from_pages(current_page_bodies(pages, "directory")).select(*DIRECTORY_COLUMNS)


def extract_primary_feed(pages: DataFrame) -> DataFrame:
    bodies = current_page_bodies(pages, "primary_feed")
    return primary_feed_from_cells(primary_feed_cells(bodies)).select(*PRIMARY_FEED_COLUMNS)


def extract_value_feed(pages: DataFrame) -> DataFrame:
    bodies = current_page_bodies(pages, "value_feed")
    return value_feed_from_cells(value_feed_cells(bodies)).select(*VALUE_FEED_COLUMNS)


EXTRACTORS = {
    "player_log": player_games_from_pages,
    "team_log": team_games_from_pages,
    "directory": directory_from_pages,
    "primary_feed": lambda bodies: primary_feed_from_cells(primary_feed_cells(bodies)),
    "value_feed": lambda bodies: value_feed_from_cells(value_feed_cells(bodies)),
}
TABLE_COLUMNS = {
    "player_log": PLAYER_GAME_COLUMNS,
    "team_log": TEAM_GAME_COLUMNS,
    "directory": DIRECTORY_COLUMNS,
    "primary_feed": PRIMARY_FEED_COLUMNS,
    "value_feed": VALUE_FEED_COLUMNS,
}


def unparsed_feed_cells(pages: DataFrame) -> DataFrame:
    """Feed cells that exist but whose cleaned text is not a number."""
    primary = primary_feed_cells(current_page_bodies(pages, "primary_feed"))
    fields = F.array(*[F.lit(f) for f in PRIMARY_FIELDS])
    primary_bad = primary.select(
        "slate_id", "row_no", F.posexplode("texts").alias("i", "text")
    ).where(F.col("text").isNotNull() & parse_money("text").isNull()).select(
        F.lit("primary").alias("feed"), "slate_id", "row_no", F.element_at(fields, F.col("i") + 1).alias("field"), "text"
    )
    value = value_feed_cells(current_page_bodies(pages, "value_feed"))
    value_bad = value.where(F.col("text").isNotNull() & parse_double("text").isNull()).select(
        F.lit("value").alias("feed"), "slate_id", "row_no", F.lit("points_per_k").alias("field"), "text"
    )
    return primary_bad.unionByName(value_bad)
