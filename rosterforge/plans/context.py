"""Inputs of one run: the tables of a folder and what is derived from them.

``Inputs`` reads each table on first use and builds derived tables (current
pages, extracted logs and feeds, the clean listing, the registry lookup, feed
matches, projections, the pool) lazily, once per run, as DataFrames.  Jobs pick
what they need; Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rosterforge.operators import feeds, listing, projections, registry
from rosterforge.sources import extract, pages, tables

DEFAULT_SEASON = 2019


class Inputs:
    """Tables of ``base_dir`` plus lazily derived tables.

    ``registry`` replaces the folder's ``player_registry`` (for example a synced
    snapshot); ``season`` picks the game logs the rates come from.
    """

    def __init__(self, spark: SparkSession, base_dir: str, registry_df: DataFrame | None = None, season: int = DEFAULT_SEASON):
        self.spark = spark
        self.base_dir = base_dir
        self.season = season
        self._registry = registry_df

    # -- stored tables ---------------------------------------------------
    @cached_property
    def slate_rows(self) -> DataFrame:
        return tables.read_slate_rows(self.spark, self.base_dir)

    @cached_property
    def registry(self) -> DataFrame:
        if self._registry is not None:
            return self._registry
        return tables.read_player_registry(self.spark, self.base_dir)

    @cached_property
    def crawl_pages(self) -> DataFrame:
        return tables.read_crawl_pages(self.spark, self.base_dir)

    @cached_property
    def team_names(self) -> DataFrame:
        return tables.read_team_names(self.spark, self.base_dir)

    @cached_property
    def csv_projections(self) -> DataFrame:
        return tables.read_csv_projections(self.spark, self.base_dir)

    @cached_property
    def lineup_population(self) -> DataFrame:
        return tables.read_lineup_population(self.spark, self.base_dir)

    # -- crawl -----------------------------------------------------------
    @cached_property
    def current_pages(self) -> DataFrame:
        return pages.current_pages(self.crawl_pages)

    @cached_property
    def player_games(self) -> DataFrame:
        return extract.extract_player_games(self.crawl_pages, keep_seconds=True)

    @cached_property
    def season_games(self) -> DataFrame:
        """The player games of ``season``."""
        return extract.extract_player_games(self.crawl_pages, keep_seconds=True, season=self.season)

    @cached_property
    def team_games(self) -> DataFrame:
        return extract.extract_team_games(self.crawl_pages)

    @cached_property
    def directory(self) -> DataFrame:
        return extract.extract_directory(self.crawl_pages)

    @cached_property
    def primary_feed(self) -> DataFrame:
        return extract.extract_primary_feed(self.crawl_pages)

    @cached_property
    def value_feed(self) -> DataFrame:
        return extract.extract_value_feed(self.crawl_pages)

    # -- listing and registry -------------------------------------------
    @cached_property
    def listing(self) -> DataFrame:
        return listing.clean_listing(self.slate_rows)

    @cached_property
    def players(self) -> DataFrame:
        """Registered slate players (the registry lookup of the listing)."""
        return registry.lookup_registry(self.listing, self.registry)

    @cached_property
    def csv_feed(self) -> DataFrame:
        return feeds.csv_feed_ingest(self.csv_projections)

    # -- projections -------------------------------------------------------
    @cached_property
    def rates(self) -> DataFrame:
        return projections.per_minute_rates(self.player_games)

    @cached_property
    def primary_match(self) -> DataFrame:
        return feeds.attach_primary_feed(self.players, self.primary_feed)

    @cached_property
    def csv_match(self) -> DataFrame:
        return feeds.attach_csv_feed(self.players, self.csv_feed)

    @cached_property
    def value_match(self) -> DataFrame:
        return feeds.attach_value_feed(self.players, self.value_feed)

    @cached_property
    def player_rates(self) -> DataFrame:
        return projections.attach_rates(self.players, projections.per_minute_rates(self.season_games), self.season)

    @cached_property
    def model(self) -> DataFrame:
        return projections.model_projections(self.primary_match, self.player_rates)

    @cached_property
    def consensus(self) -> DataFrame:
        return projections.consensus_projections(self.primary_match, self.csv_match, self.value_match)

    @cached_property
    def candidates(self) -> DataFrame:
        return projections.available(self.players)

    def projected(self, source: str = "primary") -> DataFrame:
        """Candidates with the chosen projection: 'primary', 'model', 'consensus' or 'value'."""
        if source == "primary":
            return projections.with_projection(self.candidates, self.primary_match, "points")
        if source == "model":
            return projections.with_projection(self.candidates, self.model, "model_points")
        if source == "consensus":
            return projections.with_projection(self.candidates, self.consensus, "consensus")
        if source == "value":
            return projections.with_projection(self.candidates, self.value_match, "value_points")
        raise ValueError(f"unknown projection source {source!r}; use one of {projections.SOURCES}")

    def pool(self, source: str = "primary") -> DataFrame:
        return projections.keep_projected(self.projected(source))
