"""Addresses of the stored pages and the keys they carry.

The stats host serves three layouts, told apart by path:

* player game log ``/players/L/CODE/gamelog/SEASON``; its profile link is
  ``/players/L/CODE.html``
* team game log ``/teams/ABBR/SEASON/gamelog/``
* alphabetical directory ``/players/L/?page=N``

The two projection feeds each live at one fixed address, fetched again for every
slate, so a feed page is tied to its slate by ``slate_id``.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Host of the stats site and the fixed addresses of the two projection feeds.
STATS_HOST = "https://hoopstats.example"
PRIMARY_FEED_URL = "https://projections-feed.example/basketball/daily-fantasy/projections"
VALUE_FEED_URL = "https://value-picks.example/dfs/basketball-value-plays/48213?src=bar3"

PLAYER_LOG_RE = r"^https://hoopstats\.example/players/([^/?#]+)/([^/?#]+)/gamelog/([0-9]+)$"
TEAM_LOG_RE = r"^https://hoopstats\.example/teams/([^/?#]+)/([0-9]+)/gamelog/$"
DIRECTORY_RE = r"^https://hoopstats\.example/players/([^/?#]+)/\?page=([0-9]+)$"

KINDS = ("player_log", "team_log", "directory", "primary_feed", "value_feed", "other")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_kind(url: Column | str, kind: str) -> Column:
    """Whether an address is of one kind, in a form that a scan can check against its statistics."""
    u = _col(url)
    if kind == "player_log":
        return u.startswith(f"{STATS_HOST}/players/") & u.rlike(PLAYER_LOG_RE)
    if kind == "team_log":
        return u.startswith(f"{STATS_HOST}/teams/") & u.rlike(TEAM_LOG_RE)
    if kind == "directory":
        return u.startswith(f"{STATS_HOST}/players/") & u.rlike(DIRECTORY_RE)
    if kind == "primary_feed":
        return u == PRIMARY_FEED_URL
    if kind == "value_feed":
        return u == VALUE_FEED_URL
    return page_kind(u) == kind


def page_kind(url: Column | str) -> Column:
    """The kind of an address, one of KINDS; a null address is ``other``."""
    kinds = [F.when(is_kind(url, kind), kind) for kind in KINDS if kind != "other"]
    return F.coalesce(*kinds, F.lit("other"))


def log_profile_url(url: Column | str) -> Column:
    u = _col(url)
    return F.concat(
        F.lit("/players/"),
        F.regexp_extract(u, PLAYER_LOG_RE, 1),
        F.lit("/"),
        F.regexp_extract(u, PLAYER_LOG_RE, 2),
        F.lit(".html"),
    )


def log_season(url: Column | str) -> Column:
    return F.regexp_extract(_col(url), PLAYER_LOG_RE, 3).try_cast("int")


def team_abbr(url: Column | str) -> Column:
    return F.regexp_extract(_col(url), TEAM_LOG_RE, 1)


def team_season(url: Column | str) -> Column:
    return F.regexp_extract(_col(url), TEAM_LOG_RE, 2).try_cast("int")


def directory_letter(url: Column | str) -> Column:
    return F.regexp_extract(_col(url), DIRECTORY_RE, 1)


def directory_page(url: Column | str) -> Column:
    return F.regexp_extract(_col(url), DIRECTORY_RE, 2).try_cast("int")


def gamelog_url(profile_url: Column | str, season: Column | str | int) -> Column:
    """Game-log address of a profile: the link minus ``.html`` (five characters)."""
    p = _col(profile_url)
    s = F.lit(season) if isinstance(season, int) else _col(season)
    stem = F.substring(p, F.lit(1), F.length(p) - 5)
    return F.concat(F.lit(STATS_HOST), stem, F.lit("/gamelog/"), s.cast("string"))


def name_letter(last_name: Column | str) -> Column:
    """Directory letter of a player: the lower-cased first character of the last name."""
    return F.lower(F.substring(_col(last_name), 1, 1))


NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")


def plain_name(name: str) -> str:
    """A name without case, accents, punctuation, white space and a suffix like Jr."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
    words = re.findall(r"\w+", "".join(c if c.isalpha() or c.isdecimal() else " " for c in letters))
    if len(words) > 1 and words[-1] in NAME_SUFFIXES:
        words.pop()
    return "".join(words)


@F.pandas_udf(T.StringType())
def name_form(names: pd.Series) -> pd.Series:
    """``plain_name`` of each name; Spark has no function that takes accents apart."""
    return names.map(plain_name, na_action="ignore")
