"""Slate listings: validation, the clean listing and listing audits.

A slate export can be loaded twice (exact copies) and can list a player twice
with different values.  The *clean listing* keeps one row per ``(slate_id,
player_id)`` whose stored rows are all identical, and leaves out the keys whose
rows conflict.  Both facts come from one grouped aggregation: the smallest and
largest row of a key are equal exactly when all its rows are.  The aggregation
combines map-side, so a key stored many times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("slate_id", "player_id")


def _value_columns(slate_rows: DataFrame) -> list[str]:
    return [c for c in slate_rows.columns if c not in KEY]


def listing_groups(slate_rows: DataFrame) -> DataFrame:
    """Per key: the row (as a struct), whether all copies agree, and the copy count."""
    values = _value_columns(slate_rows)
    grouped = slate_rows.groupBy(*KEY).agg(
        F.min(F.struct(*values)).alias("lo"),
        F.max(F.struct(*values)).alias("hi"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(*KEY, F.col("lo").eqNullSafe(F.col("hi")).alias("agree"), F.col("lo").alias("row"), "copies")


def clean_listing(slate_rows: DataFrame) -> DataFrame:
    """Repeated rows counted once; keys whose rows differ left out."""
    values = _value_columns(slate_rows)
    groups = listing_groups(slate_rows).where("agree")
    return groups.select(*KEY, *[F.col(f"row.{c}").alias(c) for c in values])


def slate_ingest(slate_rows: DataFrame) -> DataFrame:
    """One row per stored key with its status ('ok' or 'conflict') and copy count."""
    groups = listing_groups(slate_rows)
    ok = F.col("agree")
    return groups.select(
        *KEY,
        F.when(ok, F.lit("ok")).otherwise(F.lit("conflict")).alias("status"),
        "copies",
        *[F.when(ok, F.col(f"row.{c}")).alias(c) for c in ("nickname", "position", "salary", "injury")],
    )


def conflicting_rows(slate_rows: DataFrame) -> DataFrame:
    """The stored rows of keys whose copies disagree, for quarantine."""
    bad = listing_groups(slate_rows).where(~F.col("agree")).select(*KEY)
    return slate_rows.join(bad, list(KEY), "left_semi")


def ruled_out(injury_col: str = "injury"):
    """True for injury code exactly 'O'; NULL, blank and other codes are not out."""
    return F.col(injury_col).eqNullSafe(F.lit("O"))


def drop_ruled_out(listing: DataFrame) -> DataFrame:
    return listing.where(~ruled_out()).select("slate_id", "player_id", "nickname", "injury")


def duplicate_nicknames(slate_rows: DataFrame) -> DataFrame:
    """Nicknames listed under two or more player_ids in one slate.

    Distinct ``(slate_id, nickname, player_id)`` triples are formed first (a
    map-side combined aggregation), so only distinct ids reach the final group.
    """
    triples = slate_rows.select("slate_id", "nickname", "player_id").distinct()
    return (
        triples.groupBy("slate_id", "nickname")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("player_id")).alias("player_ids"))
        .where(F.col("n") >= 2)
        .select("slate_id", "nickname", "player_ids")
    )


def position_conflicts(listing: DataFrame, registry: DataFrame) -> DataFrame:
    """Listing rows whose position differs from the registry's frozen position."""
    reg = registry.select("nickname", F.col("position").alias("registry_position"))
    joined = listing.select("slate_id", "player_id", "nickname", F.col("position").alias("slate_position")).join(
        reg, "nickname", "inner"
    )
    return joined.where(~F.col("slate_position").eqNullSafe(F.col("registry_position"))).select(
        "slate_id", "player_id", "nickname", "slate_position", "registry_position"
    )
