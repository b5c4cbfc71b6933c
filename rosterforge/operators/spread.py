"""How far a lineup's score may spread, from its members' earlier games."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.functions.scoring import POINT_SCALE, point_units

QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}


def sum_distribution(members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The possible sums of one value from each member, ascending, and how likely each is.

    A member's values are equally likely.  Box scores give multiples of a tenth of
    a point, so equal sums are many and the list stays short.
    """
    sums, chance = np.zeros(1, np.int64), np.ones(1)
    for values in members:
        own, count = np.unique(values, return_counts=True)
        sums, place = np.unique(np.add.outer(sums, own), return_inverse=True)
        chance = np.bincount(place.ravel(), np.multiply.outer(chance, count / len(values)).ravel())
    return sums, chance


def score_ranges(lineups: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Mean, standard deviation and QUANTILES of every lineup's score.

    ``lineups`` hold slate_id, rank and ids; ``players`` slate_id, player_id,
    profile_url, slate_date and projected; ``games`` profile_url, game_date and
    actual.  A member scores like in any of the games before the slate's date,
    independently of the others; without such games always the projected points.
    """
    members = lineups.select("slate_id", "rank", F.explode("ids").alias("player_id")).join(players, ["slate_id", "player_id"])
    earlier = games.select(F.col("profile_url").alias("link"), "game_date", point_units("actual").alias("units"))
    before = (F.col("profile_url") == F.col("link")) & (F.col("game_date") < F.col("slate_date"))
    scores = members.join(earlier, before, "left").select("slate_id", "rank", "player_id", "projected", "units")

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        fixed, drawn = 0.0, []
        for _, own in rows.groupby("player_id"):
            if own["units"].isna().all():
                fixed += own["projected"].iloc[0]
            else:
                drawn.append(own["units"].to_numpy(np.int64))
        sums, chance = sum_distribution(drawn)
        reached = np.cumsum(chance)
        found = {name: fixed + sums[np.searchsorted(reached, q - 1e-9)] / POINT_SCALE for name, q in QUANTILES.items()}
        mean = fixed + sum(d.mean() for d in drawn) / POINT_SCALE
        deviation = np.sqrt(sum(d.var() for d in drawn)) / POINT_SCALE
        return pd.DataFrame([{"slate_id": rows["slate_id"].iloc[0], "rank": rows["rank"].iloc[0], "mean": mean, "stddev": deviation, **found}])

    columns = "slate_id bigint, rank int, mean double, stddev double, " + ", ".join(f"{name} double" for name in QUANTILES)
    # A lineup's scores are few bytes but take a while, so the lineups are dealt to all tasks whatever their size.
    tasks = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = scores.repartition(tasks, "slate_id", "rank").groupBy("slate_id", "rank").applyInPandas(spread, columns)
    return lineups.select("slate_id", "rank", "ids").join(ranges, ["slate_id", "rank"])
