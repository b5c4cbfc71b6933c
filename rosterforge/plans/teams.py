"""Jobs over stored team game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterforge.config import new_run_dir
from rosterforge.operators import teams
from rosterforge.plans.context import DEFAULT_SEASON, Inputs
from rosterforge.sources import sinks


def latest_team_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """One game per team and date; a later row on the page wins."""
    return teams.latest_team_games(Inputs(spark, base_dir).team_games)


def team_stat_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.team_stat_sides(teams.latest_team_games(Inputs(spark, base_dir).team_games))


def team_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return teams.team_logs(teams.latest_team_games(inp.team_games), inp.team_names)


def team_log_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """For and against records of every team game, written partitioned by season."""
    inp = Inputs(spark, base_dir)
    records = teams.team_log_records(teams.latest_team_games(inp.team_games), inp.team_names)
    out = new_run_dir(spark, "team_log_build")
    return sinks.write_table(records, f"{out}/team_logs", ("season",)).select(*records.columns)


def opponent_matchups(spark: SparkSession, base_dir: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """For each slate player, what the opposing team has allowed per game so far that season."""
    inp = Inputs(spark, base_dir)
    players = inp.players.join(inp.listing.select("slate_id", "player_id", "slate_date"), ["slate_id", "player_id"])
    return teams.opponent_matchups(players, teams.latest_team_games(inp.team_games), inp.team_names, season).select(
        "slate_id", "player_id", "nickname", "opponent", "games",
        *[f"{s}_allowed" for s in ("pts", "reb", "ast", "stl", "blk", "tov")], "fantasy_allowed",
    )
