"""Rest days and crowded schedules of teams.

Windows run over one row per team and kick-off instant. Their number is bounded by the calendar, so a team name that
stands in for many small opponents stays small too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
CROWDED_DAYS = 7


def team_instants(games: DataFrame, days: int = CROWDED_DAYS) -> DataFrame:
    """``team, date, rest_days, games_week_before, games_week_after`` for each instant at which a team plays.

    ``games`` has ``home_team``, ``away_team`` and ``date``. Games at the same instant count neither before nor after it.
    """
    # A game between two teams of one name is one game of that team.
    teams = F.array_distinct(F.array("home_team", "away_team"))
    instants = (games.select("date", F.explode(teams).alias("team")).where("team is not null")
                .groupBy("team", "date").agg(F.count(F.lit(1)).alias("n")).withColumn("at", F.unix_micros("date")))
    line = Window.partitionBy("team").orderBy("at")
    near = days * MICROS_PER_DAY
    return instants.select(
        "team", "date", ((F.col("at") - F.lag("at").over(line)) / MICROS_PER_DAY).alias("rest_days"),
        F.coalesce(F.sum("n").over(line.rangeBetween(-near, -1)), F.lit(0)).alias("games_week_before"),
        F.coalesce(F.sum("n").over(line.rangeBetween(1, near)), F.lit(0)).alias("games_week_after"))


def rest_days(games: DataFrame) -> DataFrame:
    """Two rows per game, one for each named team, with its rest, its other games within a week, and the rest advantage."""
    instants = team_instants(games)
    both = games.select("game_id", "season", "date", "home_team", "away_team")
    for side in ("home", "away"):
        figures = F.struct("rest_days", "games_week_before", "games_week_after")
        both = both.join(instants.select(F.col("team").alias(f"{side}_team"), "date", figures.alias(side)), [f"{side}_team", "date"], "left")

    def row(side: str, other: str):
        return F.struct(F.lit(side == "home").alias("is_home"), F.col(f"{side}_team").alias("team"), F.col(side).alias("own"),
                        (F.col(f"{side}.rest_days") - F.col(f"{other}.rest_days")).alias("rest_advantage"))

    sides = both.select("game_id", "season", "date", F.inline(F.array(row("home", "away"), row("away", "home"))))
    return sides.where("team is not null").select("game_id", "is_home", "team", "season", "date", "own.*", "rest_advantage")
