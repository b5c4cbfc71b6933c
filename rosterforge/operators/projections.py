"""Per-minute rates, the model projection and the eligible player pool.

Rates are a ratio of totals: the six stats summed over a season's played games,
divided by the minutes summed.  Minutes are summed as whole seconds, so the total
does not depend on the order rows arrive in.  The pool keeps available players
whose chosen projection is above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.scoring import RATE_STATS, consensus_projection, fantasy_points, model_projection, nonzero_count
from rosterforge.operators.asof import totals_before
from rosterforge.operators.listing import ruled_out

PLAYER_KEY = ("slate_id", "player_id")
RATE_COLUMNS = tuple(f"{s}_rate" for s in RATE_STATS)
SOURCES = ("primary", "model", "consensus", "value")


def played_games(games: DataFrame, season: int = 2019) -> DataFrame:
    """Game rows of one season in which the player took part."""
    return games.where(F.col("played") & (F.col("season") == season)).select(
        "profile_url", "season", "row_no", "minutes", "pts", "reb", "ast", "stl", "blk", "tov", "opponent"
    )


def per_minute_rates(games: DataFrame) -> DataFrame:
    """Per ``(profile_url, season)``: games, minutes and six stats per minute.

    ``games`` are extracted game rows with a ``seconds`` column; only played rows
    count.  Zero minutes give 0.0 rates.
    """
    played = games.where(F.col("played"))
    agg = played.groupBy("profile_url", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("seconds").alias("secs"),
        *[F.sum(s).alias(f"sum_{s}") for s in RATE_STATS],
    )
    minutes = F.coalesce(F.col("secs"), F.lit(0)) / F.lit(60.0)
    rates = [
        F.when(minutes > 0, F.coalesce(F.col(f"sum_{s}"), F.lit(0)) / minutes).otherwise(F.lit(0.0)).alias(f"{s}_rate")
        for s in RATE_STATS
    ]
    return agg.select("profile_url", "season", "games", minutes.alias("minutes"), *rates)


def attach_rates(players: DataFrame, rates: DataFrame, season: int = 2019) -> DataFrame:
    """Each slate player's season rates by profile link; no log gives zeros."""
    season_rates = rates.where(F.col("season") == season).select(F.col("profile_url").alias("link"), *RATE_COLUMNS)
    # Players without a link match nothing; keys of their own keep them from meeting in one task.
    link = F.coalesce("profile_url", F.concat(F.lit("#"), F.col("player_id").cast("string"))).alias("link")
    joined = players.select(*PLAYER_KEY, link).join(season_rates, "link", "left")
    return joined.select(*PLAYER_KEY, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RATE_COLUMNS])


def model_projections(primary: DataFrame, rates: DataFrame) -> DataFrame:
    """Feed minutes times per-minute rates times the scoring weights."""
    joined = primary.select(*PLAYER_KEY, "minutes").join(rates, list(PLAYER_KEY))
    return joined.select(*PLAYER_KEY, "minutes", model_projection("minutes").alias("model_points"))


def consensus_projections(primary: DataFrame, csv: DataFrame, value: DataFrame) -> DataFrame:
    """Mean of the three feeds' non-zero projections, 0.0 when none is non-zero."""
    joined = (
        primary.select(*PLAYER_KEY, "points")
        .join(csv.select(*PLAYER_KEY, "csv_points"), list(PLAYER_KEY))
        .join(value.select(*PLAYER_KEY, "value_points"), list(PLAYER_KEY))
    )
    sources = ("points", "csv_points", "value_points")
    return joined.select(
        *PLAYER_KEY,
        nonzero_count(*sources).cast("int").alias("sources"),
        consensus_projection(*sources).alias("consensus"),
    )


def available(players: DataFrame) -> DataFrame:
    """Registered slate players not ruled out (injury code exactly 'O')."""
    return players.where(~ruled_out())


def _projected_ok():
    p = F.col("projected")
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def with_projection(candidates: DataFrame, projection: DataFrame, column: str) -> DataFrame:
    proj = projection.select(*PLAYER_KEY, F.col(column).alias("projected"))
    return candidates.select(*PLAYER_KEY, "nickname", "position", "salary").join(proj, list(PLAYER_KEY), "left")


def keep_projected(projected: DataFrame) -> DataFrame:
    """Candidates whose projection is above zero (NULL and NaN are dropped)."""
    return projected.where(_projected_ok()).select(*PLAYER_KEY, "nickname", "position", "salary", "projected")


def rejected_players(projected: DataFrame) -> DataFrame:
    """Candidates whose projection is zero, negative, NaN or NULL."""
    return projected.where(~F.coalesce(_projected_ok(), F.lit(False))).select(*PLAYER_KEY, "nickname", "projected")


def projection_report(pool: DataFrame, model: DataFrame) -> DataFrame:
    """Per ``(slate_id, nickname)``: feed projection, model projection and salary.

    A nickname with two pool rows is reported once, from the larger player_id.
    """
    rows = pool.join(model.select(*PLAYER_KEY, "model_points"), list(PLAYER_KEY), "left")
    last = rows.groupBy("slate_id", "nickname").agg(
        F.max(F.struct("player_id", "projected", "model_points", "salary")).alias("last")
    )
    return last.select(
        "slate_id",
        "nickname",
        F.col("last.projected").alias("primary_points"),
        F.col("last.model_points").alias("model_points"),
        F.col("last.salary").alias("salary"),
    )


def game_scores(games: DataFrame) -> DataFrame:
    """Played games with a date and ``actual``, their fantasy points; a missing stat counts as 0."""
    actual = fantasy_points(lambda s: F.coalesce(F.col(s), F.lit(0))).alias("actual")
    return games.where(F.col("played") & F.col("game_date").isNotNull()).select("profile_url", "season", "row_no", "game_date", actual)


def actual_scores(players: DataFrame, games: DataFrame) -> DataFrame:
    """``PLAYER_KEY`` and ``actual``, the fantasy points of the game each player played on the slate's date.

    ``players`` holds profile_url and slate_date; ``games`` are played games with
    game_date.  Of several games on one date the last row of the page counts.
    """
    last = games.groupBy("profile_url", F.col("game_date").alias("slate_date")).agg(F.max(F.struct("row_no", *RATE_STATS)).alias("g"))
    scored = last.select("profile_url", "slate_date", fantasy_points(lambda s: F.coalesce(F.col(f"g.{s}"), F.lit(0))).alias("actual"))
    return players.join(scored, ["profile_url", "slate_date"]).select(*PLAYER_KEY, "actual")


def rates_before(players: DataFrame, games: DataFrame) -> DataFrame:
    """Each player's per-minute rates from the games played before the slate's date; without any, zeros."""
    dated = games.withColumnRenamed("game_date", "slate_date")
    before = totals_before(players, dated, "profile_url", "slate_date", ("seconds", *RATE_STATS))
    minutes = F.col("sum_seconds") / F.lit(60.0)
    joined = players.select(*PLAYER_KEY, "profile_url", "slate_date").join(before, ["profile_url", "slate_date"], "left")
    rates = [F.when(minutes > 0, F.col(f"sum_{s}") / minutes).otherwise(F.lit(0.0)).alias(f"{s}_rate") for s in RATE_STATS]
    return joined.select(*PLAYER_KEY, *rates)


def compare_projections(actual: DataFrame, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row for each player with an actual score and source: ``projection`` and ``actual``.

    ``sources`` maps a source's name to its table and column.  A projection that
    is NULL, NaN or zero says nothing and is left out.
    """
    joined = actual
    for name, (table, column) in sources.items():
        joined = joined.join(table.select(*PLAYER_KEY, F.col(column).cast("double").alias(f"p_{name}")), list(PLAYER_KEY), "left")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("source"), F.col(f"p_{n}").alias("projection")) for n in sources]))
    rows = joined.select(*PLAYER_KEY, "actual", each.alias("p")).select(*PLAYER_KEY, "p.source", "p.projection", "actual")
    return rows.where(F.col("projection").isNotNull() & ~F.isnan("projection") & (F.col("projection") != 0))


def projection_errors(compared: DataFrame) -> DataFrame:
    """Per slate and source: players compared, mean error and mean absolute error."""
    error = F.col("projection") - F.col("actual")
    return compared.groupBy("slate_id", "source").agg(
        F.count(F.lit(1)).alias("players"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")
    )
