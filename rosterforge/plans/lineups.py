"""Jobs over saved lineup populations: scores, validity, rankings and reports.

Saved lineups are checked against the slate's pool built from the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.operators import lineups as lu
from rosterforge.plans.context import Inputs
from rosterforge.sources import sinks

SAVED_GROUP = ("slate_id", "scenario_id", "generation")


class SavedLineups:
    """Saved lineups of a folder evaluated against that folder's pool."""

    def __init__(self, spark: SparkSession, base_dir: str, cap: int = lu.SALARY_CAP):
        self.inp = Inputs(spark, base_dir)
        self.cap = cap
        self.lookup = lu.pool_lookup(self.inp.pool())
        self.evaluated = lu.evaluate(self.inp.lineup_population, self.lookup, cap)

    @property
    def valid(self) -> DataFrame:
        return self.evaluated.where(F.col("reason").isNull())

    @property
    def ranked(self) -> DataFrame:
        return lu.rank_lineups(self.valid, SAVED_GROUP)

    @property
    def saved_counts(self) -> DataFrame:
        return self.inp.lineup_population.groupBy(*SAVED_GROUP).agg(F.count(F.lit(1)).alias("size"))

    def top(self, k: int = 100) -> DataFrame:
        return self.ranked.where(F.col("rank") <= k)

    def report(self, k: int = 100) -> DataFrame:
        top = self.top(k).select(*SAVED_GROUP, "rank", "ids", "points", "salary")
        named = lu.slot_names(top, self.lookup)
        return named.select(*SAVED_GROUP, "rank", *lu.SLOT_NAMES, "points", "salary")


def position_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each slate's pool by position with a dense index for drawing players."""
    return lu.position_pools(Inputs(spark, base_dir).pool())


def lineup_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points and salary of every saved lineup (NULL when a member is unknown)."""
    ev = SavedLineups(spark, base_dir).evaluated
    return ev.select("lineup_id", "slate_id", "scenario_id", "generation", "points", "salary")


def valid_lineups(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = SavedLineups(spark, base_dir).valid
    return ev.select("lineup_id", "slate_id", "scenario_id", "generation", "ids", "points", "salary")


def invalid_lineups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved lineups that break a rule, with the first broken rule."""
    ev = SavedLineups(spark, base_dir).evaluated
    return ev.where(F.col("reason").isNotNull()).select("lineup_id", "slate_id", "reason")


def rank_lineups(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = SavedLineups(spark, base_dir).ranked
    return ranked.select(*SAVED_GROUP, "rank", "lineup_id", "points", "salary")


def select_survivors(spark: SparkSession, base_dir: str, rate: float = 0.25, size: int | None = None) -> DataFrame:
    """The best ``round(size * rate)`` valid lineups of each saved generation."""
    saved = SavedLineups(spark, base_dir)
    sizes = saved.saved_counts if size is None else saved.saved_counts.withColumn("size", F.lit(size))
    kept = lu.select_survivors(saved.ranked, sizes, SAVED_GROUP, rate)
    return kept.select(*SAVED_GROUP, "rank", "lineup_id")


def top_lineups(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    top = SavedLineups(spark, base_dir).top(k)
    return top.select(*SAVED_GROUP, "rank", "lineup_id", "points", "salary")


def top_distinct_lineups(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Best distinct lineups per group, ignoring order within a position."""
    return lu.top_distinct(SavedLineups(spark, base_dir).ranked, SAVED_GROUP, k)


def lineup_report(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Wide report of the top saved lineups, written partitioned by generation."""
    report = SavedLineups(spark, base_dir).report(k)
    out = new_run_dir(spark, "lineup_report")
    written = sinks.write_table(report, f"{out}/report", ("generation",))
    return written.select(*SAVED_GROUP, "rank", *lu.SLOT_NAMES, "points", "salary")


def best_lineup(spark: SparkSession, base_dir: str, rank: int = 1) -> DataFrame:
    """Per slate and scenario: the lineup at ``rank`` of its last generation with a valid lineup."""
    report = SavedLineups(spark, base_dir).report()
    best = lu.best_lineup(report, ("slate_id", "scenario_id"), rank)
    return best.select("slate_id", "scenario_id", "generation", *lu.SLOT_NAMES, "points", "salary")


def generation_best_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per saved generation: lineup count, valid count, distinct classes and best points."""
    saved = SavedLineups(spark, base_dir)
    ev = saved.evaluated.withColumn("ok", F.col("reason").isNull())
    ev = ev.withColumn("canonical", F.when(F.col("ok"), lu.canonical_ids()))
    return ev.groupBy(*SAVED_GROUP).agg(
        F.count(F.lit(1)).alias("lineups"),
        F.count_if("ok").alias("valid"),
        F.count_distinct("canonical").alias("classes"),
        F.max(F.when(F.col("ok"), F.col("units"))).alias("best_units"),
    ).select(
        *SAVED_GROUP, "lineups", "valid", "classes", (F.col("best_units") / F.lit(1e6)).alias("best_points")
    )


def lineup_exposure(spark: SparkSession, base_dir: str, report: DataFrame | None = None, k: int = 100) -> DataFrame:
    """How many of the top ``k`` lineups of each search and generation hold each player.

    The lineups are the saved ones, or those of ``report``, the report of a search
    as ``rosterforge.plans.search.read_report`` gives it.
    """
    saved = SavedLineups(spark, base_dir)
    top = saved.top(k) if report is None else report.where(F.col("rank") <= k)
    return lu.exposure(top.select(*SAVED_GROUP, "ids"), saved.inp.pool(), SAVED_GROUP)
