"""Attach a per-team table to a game row twice: once for each side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_both_sides(games: DataFrame, per_team: DataFrame, keys: Sequence[str],
                      renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Left-join ``per_team`` as the home side and then as the away side.

    ``per_team`` must be unique on ``team`` plus ``keys`` (for example
    ``("season",)``). ``renames`` maps a per-team column to a suffix; the
    attached columns are ``home_<suffix>`` and ``away_<suffix>``. The join
    strategy is left to the planner: a broadcast when the table is small
    enough by the planner's size check, a sort-merge join otherwise.
    """
    out = games
    for side in ("home", "away"):
        cols = [F.col("team").alias(f"{side}_team"), *[F.col(k) for k in keys],
                *[F.col(src).alias(f"{side}_{dst}") for src, dst in renames]]
        out = out.join(per_team.select(*cols), [f"{side}_team", *keys], "left")
    return out
