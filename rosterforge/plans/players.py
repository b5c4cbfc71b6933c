"""Jobs over listings, the registry, feeds and projections."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterforge.config import new_run_dir
from rosterforge.functions import keys
from rosterforge.operators import feeds, learned, listing, projections, registry
from rosterforge.plans.context import Inputs
from rosterforge.sources import extract, pages, sinks
from rosterforge.sources.tables import REGISTRY_COLUMNS


# -- listings --------------------------------------------------------------

def slate_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate listings: one row per stored key, conflicts quarantined.

    Writes the clean listing and the conflicting rows, and returns the status
    table.
    """
    inp = Inputs(spark, base_dir)
    out = new_run_dir(spark, "slate_ingest")
    status = sinks.write_table(listing.slate_ingest(inp.slate_rows), f"{out}/status")
    sinks.write_table(listing.clean_listing(inp.slate_rows), f"{out}/listing", ("slate_id",))
    sinks.write_table(listing.conflicting_rows(inp.slate_rows), f"{out}/quarantine")
    return status


def drop_ruled_out(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.drop_ruled_out(Inputs(spark, base_dir).listing)


def duplicate_nicknames(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing.duplicate_nicknames(Inputs(spark, base_dir).slate_rows)


def position_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return listing.position_conflicts(inp.listing, inp.registry)


def csv_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One points value per CSV-feed name; ambiguous names are quarantined."""
    inp = Inputs(spark, base_dir)
    out = new_run_dir(spark, "csv_feed_ingest")
    result = sinks.write_table(inp.csv_feed, f"{out}/csv_feed")
    ambiguous = result.where(F.col("status") == "ambiguous").select("slate_id", "name")
    sinks.write_table(inp.csv_projections.join(ambiguous, ["slate_id", "name"], "left_semi"), f"{out}/quarantine")
    return result


# -- registry ----------------------------------------------------------------

def lookup_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).players


def register_new_players(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return registry.register_new_players(inp.listing, inp.registry)


def resolve_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return registry.resolve_profiles(registry.register_new_players(inp.listing, inp.registry), inp.directory)


def _backfill(spark: SparkSession, base_dir: str, alias: str, names: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    feed_names = {
        "primary": lambda: inp.primary_feed.select("slate_id", "name"),
        "csv": lambda: inp.csv_projections.select("slate_id", "name"),
        "value": lambda: inp.value_feed.select("slate_id", "name"),
    }[names]()
    filled = registry.backfill_alias(inp.registry, inp.listing, feed_names, alias)
    return filled.select("nickname", alias, "changed")


def backfill_primary_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return _backfill(spark, base_dir, "primary_alias", "primary")


def backfill_csv_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return _backfill(spark, base_dir, "csv_alias", "csv")


def backfill_value_alias(spark: SparkSession, base_dir: str) -> DataFrame:
    return _backfill(spark, base_dir, "value_alias", "value")


def with_feed_aliases(inp: Inputs, *feeds_wanted: str) -> DataFrame:
    """The registry with empty ``csv`` or ``value`` aliases filled where the feed lists the nickname."""
    filled = inp.registry
    for feed in feeds_wanted:
        listed = inp.csv_projections if feed == "csv" else inp.value_feed
        filled = registry.backfill_alias(filled, inp.listing, listed.select("slate_id", "name"), f"{feed}_alias").drop("changed")
    return filled


def unresolved_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.unresolved_players(Inputs(spark, base_dir).registry)


def sync_and_write_registry(inp: Inputs, path: str) -> DataFrame:
    """Sync the registry of ``inp`` and write it as a new snapshot at ``path``."""
    synced = registry.sync_registry(inp.registry, inp.listing, inp.directory, inp.primary_feed)
    synced = synced.repartition("nickname").sortWithinPartitions("nickname")
    registry.check_unique(synced)
    return sinks.write_table(synced.select(*REGISTRY_COLUMNS), path)


def registry_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register new nicknames, resolve profiles, backfill primary aliases; write a snapshot."""
    out = new_run_dir(spark, "registry_sync")
    return sync_and_write_registry(Inputs(spark, base_dir), f"{out}/registry")


# -- feeds and projections -------------------------------------------------------

def attach_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).player_rates


def attach_primary_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).primary_match


def attach_csv_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).csv_match.select("slate_id", "player_id", "csv_points", "ambiguous")


def attach_value_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).value_match.select("slate_id", "player_id", "points_per_k", "value_points")


def model_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).model


def consensus_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    return Inputs(spark, base_dir).consensus


def unmatched_players(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return feeds.unmatched_players(inp.players, inp.primary_match, inp.csv_match, inp.value_match)


def suggest_feed_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """For slate players a feed seems to lack, the name it lists them under despite another spelling."""
    inp = Inputs(spark, base_dir)
    listed = {"primary": inp.primary_feed, "csv": inp.csv_feed.where(F.col("status") == "ok"), "value": inp.value_feed}
    names = [rows.select(F.lit(feed).alias("feed"), "slate_id", "name") for feed, rows in listed.items()]
    unmatched = feeds.unmatched_players(inp.players, inp.primary_match, inp.csv_match, inp.value_match)
    return feeds.suggest_aliases(unmatched, reduce(DataFrame.unionByName, names), inp.listing)


def feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return feeds.feed_coverage(inp.players, inp.primary_match, inp.csv_match, inp.value_match)


def keep_projected(spark: SparkSession, base_dir: str, source: str = "primary") -> DataFrame:
    """Available players whose projection from ``source`` is above zero."""
    return Inputs(spark, base_dir).pool(source)


def rejected_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return projections.rejected_players(Inputs(spark, base_dir).projected("primary"))


def build_pool(inp: Inputs, out_dir: str, source: str = "primary") -> DataFrame:
    """Write the pool (partitioned by slate) and the rejected players; return the pool.

    The projections behind both are written first, so that stored pages are extracted once.
    """
    projected = sinks.write_table(inp.projected(source), f"{out_dir}/projected")
    # A slate's players meet in one task, which writes one file for it; else every task would write one for every slate.
    pool = sinks.write_table(projections.keep_projected(projected).repartition("slate_id"), f"{out_dir}/pool", ("slate_id",))
    sinks.write_table(projections.rejected_players(projected), f"{out_dir}/rejected")
    return pool.select("slate_id", "player_id", "nickname", "position", "salary", "projected")


def player_pool_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each slate's eligible pool, projected by the primary feed; written by slate."""
    return build_pool(Inputs(spark, base_dir), new_run_dir(spark, "player_pool_build"))


def value_feed_pool_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each slate's eligible pool, projected by the value feed; empty value aliases are filled first."""
    filled = with_feed_aliases(Inputs(spark, base_dir), "value")
    return build_pool(Inputs(spark, base_dir, registry_df=filled), new_run_dir(spark, "value_feed_pool_build"), "value")


def projection_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per slate and projection source, how far the projections missed what players really scored that day.

    The model sees only games before the slate's date.  The compared players are
    written with each projection and their score.
    """
    out = new_run_dir(spark, "projection_backtest")
    actual, sources = scores_and_projections(Inputs(spark, base_dir), out)
    compared = projections.compare_projections(actual, sources)
    return projections.projection_errors(sinks.write_table(compared, f"{out}/compared"))


def scores_and_projections(inp: Inputs, out_dir: str) -> tuple[DataFrame, dict[str, tuple[DataFrame, str]]]:
    """What players really scored on their slate's date, and every source's projections with their column.

    The model's rates come from games before the slate's date.
    """
    games = inp.season_games.where("played")
    games = sinks.write_table(games, f"{out_dir}/games")
    players = dated_players(inp).where(F.col("profile_url").isNotNull() & F.col("slate_date").isNotNull())
    return projections.actual_scores(players, games), {
        "primary": (inp.primary_match, "points"),
        "csv": (inp.csv_match, "csv_points"),
        "value": (inp.value_match, "value_points"),
        "consensus": (inp.consensus, "consensus"),
        "model": (projections.model_projections(inp.primary_match, projections.rates_before(players, games)), "model_points"),
    }


def dated_players(inp: Inputs) -> DataFrame:
    """Registered slate players with their profile link and the slate's date."""
    dates = inp.listing.select("slate_id", "player_id", "slate_date")
    return inp.players.select("slate_id", "player_id", "profile_url").join(dates, ["slate_id", "player_id"])


def learned_projections(spark: SparkSession, base_dir: str, season: int = 2018) -> DataFrame:
    """Learn projections from one season's games and test them on every game of the next.

    The trained model is written to ``model``, and its projection of every slate
    player, from games before the slate's date, to ``projections``.
    """
    out = new_run_dir(spark, "learned_projections")
    inp = Inputs(spark, base_dir)
    games = sinks.write_table(projections.game_scores(inp.player_games), f"{out}/games")
    learned.train(games, season).save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    # Players without a link have no games; keys of their own keep them from meeting in one task.
    link = F.coalesce("profile_url", F.concat(F.lit("#"), F.col("player_id").cast("string")))
    asked = dated_players(inp).withColumn("profile_url", link).withColumnRenamed("slate_date", "game_date")
    slates = learned.with_history(games.unionByName(asked, allowMissingColumns=True)).where(F.col("slate_id").isNotNull())
    projected = learned.predict(model, slates).select("slate_id", "player_id", F.col("predicted").alias("projected"))
    sinks.write_table(projected, f"{out}/projections")
    tested = learned.with_history(games.where(F.col("season") <= season + 1)).where(F.col("season") == season + 1)
    return learned.predict(model, tested).select("profile_url", "row_no", "game_date", "actual", "predicted")


def projection_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each player's primary-feed projection moved over all fetches of the day."""
    crawled = Inputs(spark, base_dir).crawl_pages
    fetches = crawled.where(keys.is_kind("url", "primary_feed") & (F.col("status") == 200))
    rows = extract.primary_feed_from_cells(extract.primary_feed_cells(pages.spread_pages(crawled, fetches)))
    current = pages.current_pages(fetches).select("page_id", F.lit(True).alias("current"))
    dated = fetches.select("page_id", "fetched_at").join(current, "page_id", "left").fillna(False, ["current"])
    return feeds.projection_movement(rows.select("page_id", "slate_id", "row_no", "name", "points").join(dated, "page_id"))


def write_projection_report(inp: Inputs, pool: DataFrame, out_dir: str) -> DataFrame:
    report = projections.projection_report(pool, inp.model)
    written = sinks.write_table(report, f"{out_dir}/projection_report")
    sinks.write_csv(written, f"{out_dir}/projection_report_csv")
    return written


def projection_compare_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed projection, model projection and price of every pool player; written with a header."""
    inp = Inputs(spark, base_dir)
    out = new_run_dir(spark, "projection_compare_report")
    pool = build_pool(inp, out)
    return write_projection_report(inp, pool, out)


# -- reference SQL (DuckDB, over views named after the tables) -----------------------
# Each states what the query of the same name returns, as an independent check.

CLEAN_LISTING_SQL = """
clean_keys AS (
  SELECT slate_id, player_id
  FROM slate_rows
  GROUP BY slate_id, player_id
  HAVING count(DISTINCT (nickname, position, first_name, last_name, team, opponent, salary,
                         injury, injury_details, slate_date)) = 1
),
listing AS (
  SELECT DISTINCT s.* FROM slate_rows s JOIN clean_keys USING (slate_id, player_id)
)"""

SLATE_INGEST_SQL = """
WITH g AS (
  SELECT slate_id, player_id, count(*) AS copies,
         count(DISTINCT (nickname, position, first_name, last_name, team, opponent, salary,
                         injury, injury_details, slate_date)) AS variants,
         any_value(nickname) AS nickname, any_value(position) AS position,
         any_value(salary) AS salary, any_value(injury) AS injury
  FROM slate_rows GROUP BY slate_id, player_id
)
SELECT slate_id, player_id, CASE WHEN variants = 1 THEN 'ok' ELSE 'conflict' END AS status, copies,
       CASE WHEN variants = 1 THEN nickname END AS nickname,
       CASE WHEN variants = 1 THEN position END AS position,
       CASE WHEN variants = 1 THEN salary END AS salary,
       CASE WHEN variants = 1 THEN injury END AS injury
FROM g
"""

DROP_RULED_OUT_SQL = "WITH" + CLEAN_LISTING_SQL + """
SELECT slate_id, player_id, nickname, injury FROM listing WHERE injury IS DISTINCT FROM 'O'
"""

DUPLICATE_NICKNAMES_SQL = """
SELECT slate_id, nickname, list_sort(list(DISTINCT player_id)) AS player_ids
FROM slate_rows GROUP BY slate_id, nickname HAVING count(DISTINCT player_id) >= 2
"""

POSITION_CONFLICTS_SQL = "WITH" + CLEAN_LISTING_SQL + """
SELECT l.slate_id, l.player_id, l.nickname, l.position AS slate_position, r.position AS registry_position
FROM listing l JOIN player_registry r USING (nickname)
WHERE l.position IS DISTINCT FROM r.position
"""

LOOKUP_REGISTRY_SQL = "WITH" + CLEAN_LISTING_SQL + """
SELECT l.slate_id, l.player_id, l.nickname, r.position, r.profile_url, r.primary_alias, r.csv_alias,
       r.value_alias, l.salary, l.opponent, l.injury
FROM listing l JOIN player_registry r USING (nickname)
"""

REGISTER_NEW_PLAYERS_SQL = "WITH" + CLEAN_LISTING_SQL + """,
unseen AS (SELECT * FROM listing WHERE nickname NOT IN (SELECT nickname FROM player_registry))
SELECT nickname, arg_min(position, (slate_id, player_id)) AS position,
       arg_min(first_name, (slate_id, player_id)) AS first_name,
       arg_min(last_name, (slate_id, player_id)) AS last_name,
       arg_min(team, (slate_id, player_id)) AS team
FROM unseen GROUP BY nickname
"""

UNRESOLVED_PLAYERS_SQL = """
SELECT nickname, (profile_url IS NULL OR profile_url = '') AS missing_profile,
       (primary_alias IS NULL OR primary_alias = '') AS missing_alias
FROM player_registry
WHERE profile_url IS NULL OR profile_url = '' OR primary_alias IS NULL OR primary_alias = ''
"""

CSV_FEED_INGEST_SQL = """
SELECT slate_id, name,
       CASE WHEN count(DISTINCT coalesce(CAST(points AS VARCHAR), '<null>')) = 1 THEN any_value(points) END AS points,
       CASE WHEN count(DISTINCT coalesce(CAST(points AS VARCHAR), '<null>')) = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       count(*) AS rows
FROM csv_projections GROUP BY slate_id, name
"""

ATTACH_CSV_FEED_SQL = "WITH" + CLEAN_LISTING_SQL + """,
players AS (SELECT l.slate_id, l.player_id, r.csv_alias FROM listing l JOIN player_registry r USING (nickname)),
feed AS (""" + CSV_FEED_INGEST_SQL + """)
SELECT p.slate_id, p.player_id,
       CASE WHEN f.status = 'ambiguous' THEN 0.0 ELSE coalesce(f.points, 0.0) END AS csv_points,
       coalesce(f.status = 'ambiguous', false) AS ambiguous
FROM players p LEFT JOIN feed f ON f.slate_id = p.slate_id AND f.name = p.csv_alias
"""

BACKFILL_CSV_ALIAS_SQL = "WITH" + CLEAN_LISTING_SQL + """,
hits AS (
  SELECT DISTINCT l.nickname FROM listing l
  JOIN csv_projections c ON c.slate_id = l.slate_id AND c.name = l.nickname
)
SELECT r.nickname,
       CASE WHEN (r.csv_alias IS NULL OR r.csv_alias = '') AND h.nickname IS NOT NULL THEN r.nickname
            ELSE r.csv_alias END AS csv_alias,
       ((r.csv_alias IS NULL OR r.csv_alias = '') AND h.nickname IS NOT NULL) AS changed
FROM player_registry r LEFT JOIN hits h USING (nickname)
"""
