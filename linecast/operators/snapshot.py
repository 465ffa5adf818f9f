"""Season rating snapshots and the prior-season ratings of each side.

A team's snapshot for a season is read from one of its labelled games that
season: the latest home game (by date, then game id), else the latest away
game. Its values are that side's same-season SP+ and FPI ratings, which the
training data attaches by team and season. A game's features then use the
snapshot of exactly the previous season, so nothing from the game's own season
leaks in; a gap year, the first season or a missing value gives 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.operators.dedup import keep_first

# Snapshot value name and the flat-table column it comes from.
SP_SNAPSHOT = (
    ("sp_rating", "rating"), ("sp_ranking", "ranking"), ("sp_offense", "sp_offense"),
    ("sp_offense_ranking", "sp_offense_ranking"), ("sp_defense", "sp_defense"),
    ("sp_defense_ranking", "sp_defense_ranking"), ("sp_special_teams", "sp_special_teams"),
)
FPI_SNAPSHOT = (
    ("fpi", "fpi"), ("fpi_offense", "offense_efficiency"), ("fpi_defense", "defense_efficiency"),
    ("fpi_special_teams", "special_teams_efficiency"),
)
SNAPSHOT_VALUES = tuple(name for name, _ in SP_SNAPSHOT + FPI_SNAPSHOT)


def team_season_snapshot(labelled: DataFrame, sp_flat: DataFrame | None,
                         fpi_flat: DataFrame | None) -> DataFrame:
    """One row per team and season with a dated labelled game, with its ratings."""
    sides = labelled.where(F.col("date").isNotNull()).select(
        "season", "date", "game_id",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team").alias("team"), F.lit(False).alias("is_home")),
        )),
    ).where(F.col("team").isNotNull())
    chosen = keep_first(sides, ["team", "season"],
                        [F.col("is_home").desc(), F.col("date").desc(), F.col("game_id").desc()])
    out = chosen.select("team", "season", "game_id", "is_home")
    for flat, values in ((sp_flat, SP_SNAPSHOT), (fpi_flat, FPI_SNAPSHOT)):
        if flat is not None:
            ratings = flat.select("team", "season",
                                  *[F.col(src).cast("double").alias(dst) for dst, src in values])
            out = out.join(ratings, ["team", "season"], "left")
        else:
            out = out.select("*", *[F.lit(None).cast("double").alias(dst) for dst, _ in values])
    return out.select("team", "season", "game_id", "is_home", *SNAPSHOT_VALUES)


def attach_prior_season(games: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add ``home_<value>`` and ``away_<value>`` from the previous season's snapshot, 0.0 if absent."""
    prior = snapshot.select(F.col("team"), (F.col("season") + 1).alias("season"), *SNAPSHOT_VALUES)
    out = games
    for side in ("home", "away"):
        side_prior = prior.select(F.col("team").alias(f"{side}_team"), "season",
                                  *[F.col(v).alias(f"_{side}_{v}") for v in SNAPSHOT_VALUES])
        out = out.join(side_prior, [f"{side}_team", "season"], "left")
        out = out.select("*", *[F.coalesce(F.col(f"_{side}_{v}"), F.lit(0.0)).alias(f"{side}_{v}")
                                for v in SNAPSHOT_VALUES]).drop(
            *[f"_{side}_{v}" for v in SNAPSHOT_VALUES])
    return out


def prior_columns() -> list[str]:
    return [f"{side}_{v}" for side in ("home", "away") for v in SNAPSHOT_VALUES]
