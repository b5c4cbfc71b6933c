"""The player registry: one row per nickname with its profile link and aliases.

Upkeep follows three rules.  A nickname never seen before is inserted from its
first sighting (lowest ``slate_id``, then ``player_id``) and keeps those values
for ever.  Only inserted players get a profile link, from the first bold
directory entry with the same name under their last name's initial.  An empty
feed alias is filled with the nickname once a slate's feed lists that exact
name.  Every step is an anti-, semi- or left join on the nickname.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.keys import name_letter
from rosterforge.sources.tables import REGISTRY_COLUMNS

INSERT_COLUMNS = ("position", "first_name", "last_name", "team")


def blank(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(""))


def lookup_registry(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Listing rows with the registry's position, profile link and aliases (inner join)."""
    reg = registry.select("nickname", "position", "profile_url", "primary_alias", "csv_alias", "value_alias")
    rows = listing.select("slate_id", "player_id", "nickname", "salary", "opponent", "injury")
    return rows.join(reg, "nickname", "inner").select(
        "slate_id", "player_id", "nickname", "position", "profile_url",
        "primary_alias", "csv_alias", "value_alias", "salary", "opponent", "injury",
    )


def register_new_players(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows to insert: unseen nicknames with their first sighting's values."""
    unseen = listing.join(registry.select("nickname"), "nickname", "left_anti")
    first = unseen.groupBy("nickname").agg(
        F.min(F.struct("slate_id", "player_id", *INSERT_COLUMNS)).alias("first")
    )
    return first.select("nickname", *[F.col(f"first.{c}").alias(c) for c in INSERT_COLUMNS])


def first_bold_entries(directory: DataFrame) -> DataFrame:
    """Per ``(letter, name)``, the href of the first bold entry (lowest page, row)."""
    return (
        directory.where(F.col("bold"))
        .groupBy("letter", "name")
        .agg(F.min(F.struct("page", "row_no", "href")).alias("first"))
        .select("letter", "name", F.col("first.href").alias("href"))
    )


def resolve_profiles(new_players: DataFrame, directory: DataFrame) -> DataFrame:
    """Profile links for inserted players; no bold same-name entry gives NULL."""
    wanted = new_players.select("nickname", name_letter("last_name").alias("letter"))
    entries = first_bold_entries(directory).withColumnRenamed("name", "nickname")
    return wanted.join(entries, ["letter", "nickname"], "left").select(
        "nickname", "letter", F.col("href").alias("profile_url")
    )


def listed_in_feed(listing: DataFrame, feed_names: DataFrame) -> DataFrame:
    """Nicknames that some slate's feed lists under exactly that name."""
    pairs = listing.select("slate_id", "nickname").distinct()
    names = feed_names.select("slate_id", F.col("name").alias("nickname")).distinct()
    return pairs.join(names, ["slate_id", "nickname"], "left_semi").select("nickname").distinct()


def backfill_alias(registry: DataFrame, listing: DataFrame, feed_names: DataFrame, alias: str) -> DataFrame:
    """Fill a NULL or empty alias with the nickname where a feed lists the nickname.

    Returns every registry column plus ``changed``.  A filled alias is no longer
    blank, so a second run changes nothing.
    """
    hits = listed_in_feed(listing, feed_names).withColumn("hit", F.lit(True))
    joined = registry.join(hits, "nickname", "left")
    change = blank(alias) & F.coalesce(F.col("hit"), F.lit(False))
    others = [c for c in registry.columns if c != alias]
    return joined.select(
        *others,
        F.when(change, F.col("nickname")).otherwise(F.col(alias)).alias(alias),
        change.alias("changed"),
    ).select(*registry.columns, "changed")


def sync_registry(registry: DataFrame, listing: DataFrame, directory: DataFrame, primary_feed: DataFrame) -> DataFrame:
    """Register new nicknames, resolve their profiles, then backfill primary aliases."""
    new = register_new_players(listing, registry)
    resolved = resolve_profiles(new, directory).select("nickname", "profile_url")
    inserted = new.join(resolved, "nickname", "left")
    combined = registry.select(*REGISTRY_COLUMNS).unionByName(inserted, allowMissingColumns=True)
    synced = backfill_alias(combined, listing, primary_feed.select("slate_id", "name"), "primary_alias")
    return synced.select(*REGISTRY_COLUMNS)


def unresolved_players(registry: DataFrame) -> DataFrame:
    """Registered players without a profile link or a primary alias."""
    missing_profile = blank("profile_url")
    missing_alias = blank("primary_alias")
    return registry.where(missing_profile | missing_alias).select(
        "nickname", missing_profile.alias("missing_profile"), missing_alias.alias("missing_alias")
    )


def duplicate_keys(registry: DataFrame) -> DataFrame:
    """Nicknames that occur more than once (a registry must have none)."""
    return registry.groupBy("nickname").count().where(F.col("count") > 1)


def check_unique(registry: DataFrame) -> None:
    """Raise when a nickname occurs twice; run before a snapshot is written."""
    dup = duplicate_keys(registry).limit(5).collect()
    if dup:
        names = ", ".join(repr(r["nickname"]) for r in dup)
        raise ValueError(f"registry nickname is not unique: {names}")
