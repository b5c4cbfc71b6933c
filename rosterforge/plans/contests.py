"""Lineups for other contests: their own roster rules, or many entries at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.operators import contests
from rosterforge.plans.context import Inputs
from rosterforge.plans.lineups import SavedLineups


def contest_rules_lineup(spark: SparkSession, base_dir: str, rules: contests.ContestRules = contests.FLEXIBLE_SLOTS) -> DataFrame:
    """Each slate's best lineup for a contest with flexible slots, its own cap and a limit per team."""
    inp = Inputs(spark, base_dir)
    teams = inp.listing.select("slate_id", "player_id", "team")
    return contests.best_lineups(inp.pool().join(teams, ["slate_id", "player_id"]), rules)


def multi_entry_lineups(spark: SparkSession, base_dir: str, entries: int = 20, max_use: int = 10) -> DataFrame:
    """Each slate's best lineups to enter ``entries`` times, no player in more than ``max_use`` of them."""
    return contests.entered_lineups(Inputs(spark, base_dir).pool(), entries, max_use)


def repair_saved_lineups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved lineups that broke a rule, made valid again by changing as few players as possible."""
    saved = SavedLineups(spark, base_dir)
    return contests.repaired_lineups(saved.evaluated.where(F.col("reason").isNotNull()), saved.inp.pool(), saved.cap)
