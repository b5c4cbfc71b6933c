"""Projection feeds matched to slate players by alias.

Each registry row carries one alias per feed.  Matching is an exact equi-join on
``(slate_id, alias)``; the feed side is first reduced to one row per name with a
grouped ``min``/``max`` over ``struct(row_no, ...)`` (the first primary-feed row
wins, the last value-feed row wins), which combines map-side before shuffling.
Unmatched players get 0.0, as the projections treat a missing value as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.keys import name_form
from rosterforge.functions.scoring import value_to_points
from rosterforge.sources.extract import PRIMARY_FIELDS

PLAYER_KEY = ("slate_id", "player_id")


def csv_feed_ingest(csv_projections: DataFrame) -> DataFrame:
    """One row per ``(slate_id, name)``: its points when all rows agree, else ambiguous.

    NULL counts as a value: a name with a NULL row and a numeric row is ambiguous.
    """
    g = csv_projections.groupBy("slate_id", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("points").alias("valued"),
        F.min("points").alias("lo"),
        F.max("points").alias("hi"),
    )
    all_null = F.col("valued") == 0
    agree = all_null | ((F.col("valued") == F.col("rows")) & (F.col("lo") == F.col("hi")))
    return g.select(
        "slate_id",
        "name",
        F.when(agree & ~all_null, F.col("lo")).cast("double").alias("points"),
        F.when(agree, F.lit("ok")).otherwise(F.lit("ambiguous")).alias("status"),
        "rows",
    )


def first_primary_rows(primary_feed: DataFrame) -> DataFrame:
    """Per ``(slate_id, name)`` the ten values of the lowest ``row_no`` row."""
    first = primary_feed.groupBy("slate_id", "name").agg(
        F.min(F.struct("row_no", *PRIMARY_FIELDS)).alias("first")
    )
    return first.select("slate_id", "name", *[F.col(f"first.{f}").alias(f) for f in PRIMARY_FIELDS])


def attach_primary_feed(players: DataFrame, primary_feed: DataFrame) -> DataFrame:
    """Ten feed values by ``primary_alias``; no match or a blank alias gives zeros."""
    feed = first_primary_rows(primary_feed).withColumnRenamed("name", "primary_alias").withColumn("hit", F.lit(True))
    usable = players.where(F.col("primary_alias").isNotNull() & (F.col("primary_alias") != ""))
    matched = usable.select(*PLAYER_KEY, "primary_alias").join(feed, ["slate_id", "primary_alias"], "inner")
    out = players.select(*PLAYER_KEY).join(matched.drop("primary_alias"), list(PLAYER_KEY), "left")
    return out.select(
        *PLAYER_KEY,
        F.coalesce(F.col("hit"), F.lit(False)).alias("matched"),
        *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in PRIMARY_FIELDS],
    )


def attach_csv_feed(players: DataFrame, csv_ingested: DataFrame) -> DataFrame:
    """CSV-feed points by ``csv_alias``; missing, NULL or ambiguous gives 0.0."""
    feed = csv_ingested.select(
        "slate_id", F.col("name").alias("csv_alias"), "points", (F.col("status") == "ambiguous").alias("amb")
    )
    joined = players.select(*PLAYER_KEY, "csv_alias").join(feed, ["slate_id", "csv_alias"], "left")
    return joined.select(
        *PLAYER_KEY,
        F.when(F.col("amb"), F.lit(0.0)).otherwise(F.coalesce(F.col("points"), F.lit(0.0))).alias("csv_points"),
        F.coalesce(F.col("amb"), F.lit(False)).alias("ambiguous"),
        F.coalesce(~F.col("amb"), F.lit(False)).alias("matched"),
    )


def last_value_rows(value_feed: DataFrame) -> DataFrame:
    """Per ``(slate_id, name)`` the points per 1,000 of the highest ``row_no`` row."""
    last = value_feed.groupBy("slate_id", "name").agg(F.max(F.struct("row_no", "points_per_k")).alias("last"))
    return last.select("slate_id", "name", F.col("last.points_per_k").alias("points_per_k"))


def attach_value_feed(players: DataFrame, value_feed: DataFrame) -> DataFrame:
    """Value-feed points by ``value_alias``: salary times the last row's points per 1,000."""
    feed = last_value_rows(value_feed).withColumnRenamed("name", "value_alias").withColumn("hit", F.lit(True))
    joined = players.select(*PLAYER_KEY, "value_alias", "salary").join(feed, ["slate_id", "value_alias"], "left")
    ppk = F.coalesce(F.col("points_per_k"), F.lit(0.0))
    return joined.select(
        *PLAYER_KEY,
        ppk.alias("points_per_k"),
        F.coalesce(value_to_points("salary", "points_per_k"), F.lit(0.0)).alias("value_points"),
        F.coalesce(F.col("hit"), F.lit(False)).alias("matched"),
    )


def unmatched_players(players: DataFrame, primary: DataFrame, csv: DataFrame, value: DataFrame) -> DataFrame:
    """One row per player and feed that did not match, with the alias used."""
    base = players.select(*PLAYER_KEY, "nickname", "primary_alias", "csv_alias", "value_alias")
    flags = (
        base.join(primary.select(*PLAYER_KEY, F.col("matched").alias("m_primary")), list(PLAYER_KEY))
        .join(csv.select(*PLAYER_KEY, F.col("matched").alias("m_csv")), list(PLAYER_KEY))
        .join(value.select(*PLAYER_KEY, F.col("matched").alias("m_value")), list(PLAYER_KEY))
    )
    stacked = flags.select(
        *PLAYER_KEY,
        "nickname",
        F.explode(
            F.array(
                F.struct(F.lit("primary").alias("feed"), F.col("primary_alias").alias("alias"), F.col("m_primary").alias("m")),
                F.struct(F.lit("csv").alias("feed"), F.col("csv_alias").alias("alias"), F.col("m_csv").alias("m")),
                F.struct(F.lit("value").alias("feed"), F.col("value_alias").alias("alias"), F.col("m_value").alias("m")),
            )
        ).alias("f"),
    )
    return stacked.where(~F.col("f.m")).select(*PLAYER_KEY, F.col("f.feed").alias("feed"), "nickname", F.col("f.alias").alias("alias"))


def feed_coverage(players: DataFrame, primary: DataFrame, csv: DataFrame, value: DataFrame) -> DataFrame:
    """Per slate: players, and how many each feed matched."""
    flags = (
        players.select(*PLAYER_KEY)
        .join(primary.select(*PLAYER_KEY, F.col("matched").alias("p")), list(PLAYER_KEY))
        .join(csv.select(*PLAYER_KEY, F.col("matched").alias("c")), list(PLAYER_KEY))
        .join(value.select(*PLAYER_KEY, F.col("matched").alias("v")), list(PLAYER_KEY))
    )
    return flags.groupBy("slate_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if("p").alias("primary"),
        F.count_if("c").alias("csv"),
        F.count_if("v").alias("value"),
    )


def projection_movement(listed: DataFrame) -> DataFrame:
    """Per ``(slate_id, name)``: the first, last, lowest and highest points of all fetches.

    ``listed`` holds every feed row with its fetch: slate_id, page_id, fetched_at,
    ``current`` (whether it is the slate's current page), row_no, name and points.
    A name's first row in a fetch counts, and only if it has points.  Both steps
    merge in any order, so it doesn't matter when a fetch was stored.
    """
    fetched = listed.groupBy("slate_id", "name", "page_id").agg(
        F.first("fetched_at").alias("fetched_at"), F.first("current").alias("current"), F.min(F.struct("row_no", "points")).alias("row")
    )
    points = F.when(~F.isnan("row.points"), F.col("row.points"))
    when = F.when(points.isNotNull(), F.struct("fetched_at", "page_id", points.alias("points")))
    moved = fetched.groupBy("slate_id", "name").agg(
        F.count(points).alias("fetches"), F.min(when).alias("first"), F.max(when).alias("last"),
        F.min(points).alias("low_points"), F.max(points).alias("high_points"), F.max("current").alias("still_listed"),
    )
    first, last = F.col("first.points"), F.col("last.points")
    return moved.where(F.col("fetches") > 0).select(
        "slate_id", "name", "fetches", first.alias("first_points"), last.alias("last_points"), (last - first).alias("change"),
        "low_points", "high_points", "still_listed",
    )


def suggest_aliases(unmatched: DataFrame, feed_names: DataFrame, nicknames: DataFrame) -> DataFrame:
    """Names under which a feed may list the players it seems to lack.

    ``unmatched`` comes from ``unmatched_players``; ``feed_names`` holds feed,
    slate_id and name, ``nicknames`` slate_id and nickname of everyone listed.
    ``candidates`` are the feed's names that differ from the nickname in spelling
    only.  ``suggested`` is the only one, unless another listed nickname is alike too.
    """
    listed = nicknames.select("slate_id", "nickname").distinct().withColumn("form", name_form("nickname"))
    alike = listed.groupBy("slate_id", "form").agg(F.count(F.lit(1)).alias("nicknames"))
    forms = listed.join(alike, ["slate_id", "form"]).where(F.col("form") != "")
    named = feed_names.select("feed", "slate_id", "name").where(F.col("name").isNotNull()).distinct().withColumn("form", name_form("name"))
    candidates = named.groupBy("feed", "slate_id", "form").agg(F.array_sort(F.collect_list("name")).alias("candidates"))
    found = unmatched.join(forms, ["slate_id", "nickname"]).join(candidates, ["feed", "slate_id", "form"])
    only = F.when((F.size("candidates") == 1) & (F.col("nicknames") == 1), F.get("candidates", F.lit(0)))
    return found.select(*PLAYER_KEY, "feed", "nickname", "candidates", only.alias("suggested"))
