"""Team game logs: one game per team and date, tied to the team's names.

A team log page can show a date twice; the later row on the page wins.  The
de-duplication is a grouped ``max`` over ``struct(row_no, stats...)``, which
combines map-side.  ``team_names`` is a fixed dimension (one row per stats code),
so its join is left to the planner, which broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.scoring import fantasy_points
from rosterforge.operators.asof import totals_before

STATS = ("pts", "reb", "ast", "stl", "blk", "tov")
OPP_STATS = tuple(f"opp_{s}" for s in STATS)
GAME_KEY = ("stats_abbr", "season", "game_date")


def latest_team_games(team_games: DataFrame) -> DataFrame:
    """One row per ``(stats_abbr, season, game_date)``: the largest row_no; NULL dates dropped."""
    latest = (
        team_games.where(F.col("game_date").isNotNull())
        .groupBy(*GAME_KEY)
        .agg(F.max(F.struct("row_no", *STATS, *OPP_STATS)).alias("last"))
    )
    return latest.select(*GAME_KEY, *[F.col(f"last.{c}").alias(c) for c in ("row_no", *STATS, *OPP_STATS)])


def team_stat_sides(games: DataFrame, keys: tuple[str, ...] = GAME_KEY) -> DataFrame:
    """Each game as a 'for' record and an 'against' record of six stats."""
    sides = F.explode(
        F.array(
            F.struct(F.lit("for").alias("side"), *[F.col(s).alias(s) for s in STATS]),
            F.struct(F.lit("against").alias("side"), *[F.col(f"opp_{s}").alias(s) for s in STATS]),
        )
    )
    return games.select(*keys, sides.alias("x")).select(*keys, F.col("x.side").alias("side"), *[F.col(f"x.{s}").alias(s) for s in STATS])


def team_logs(latest: DataFrame, team_names: DataFrame) -> DataFrame:
    """Games joined to the team's name and slate abbreviation on ``stats_abbr``."""
    joined = latest.join(team_names.select("team_name", "slate_abbr", "stats_abbr"), "stats_abbr", "inner")
    return joined.select("team_name", "slate_abbr", "stats_abbr", "season", "game_date", *STATS, *OPP_STATS)


def team_log_records(latest: DataFrame, team_names: DataFrame) -> DataFrame:
    """Typed for and against records of every team game, with the team's names."""
    logs = team_logs(latest, team_names)
    keys = ("team_name", "slate_abbr", "stats_abbr", "season", "game_date")
    return team_stat_sides(logs, keys)


def opponent_matchups(players: DataFrame, latest: DataFrame, team_names: DataFrame, season: int) -> DataFrame:
    """What each slate player's opponent has allowed per game before the slate's date.

    ``players`` holds slate_id, player_id, nickname, opponent and slate_date.  A
    team's games are those of all its stats codes.  A player whose opponent or date
    is unknown, or whose opponent has not played yet, keeps NULL means.
    """
    codes = team_names.select("slate_abbr", "stats_abbr").distinct()
    games = latest.where(F.col("season") == season).join(F.broadcast(codes), "stats_abbr").select(
        F.col("slate_abbr").alias("opponent"), F.col("game_date").alias("slate_date"), *OPP_STATS
    )
    before = totals_before(players, games, "opponent", "slate_date", OPP_STATS)
    joined = players.join(before, ["opponent", "slate_date"], "left")
    means = joined.select(
        "slate_id", "player_id", "nickname", "opponent", F.coalesce("events", F.lit(0)).cast("long").alias("games"),
        *[F.try_divide(F.col(f"sum_opp_{s}"), F.col(f"n_opp_{s}")).alias(f"{s}_allowed") for s in STATS],
    )
    return means.withColumn("fantasy_allowed", fantasy_points(lambda s: F.col(f"{s}_allowed")))
