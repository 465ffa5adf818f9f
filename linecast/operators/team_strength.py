"""Offence and defence of every team, from its own results and adjusted for its opponents.

A game's home points are explained by a season's home level, the home team's offence and the visitors' defence, its away points the other
way round. Offences and defences are pulled towards 0 by their squares, which makes the least-squares solution unique. It is found by
conjugate gradients: each step is one join of the season's pairings with the teams' current values and one sum per opponent. The
pairings stay where their team is, so that a step moves only what the teams add to their opponents' sums. A
season may have any number of teams and games; only a few sums per season reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.session import fresh_output_dir

# No offence or defence is further than this from the exact solution.
TOLERANCE = 1e-4

KEY = ["season", "team"]


def _sides(games: DataFrame) -> DataFrame:
    """Both sides of each game: ``season, team, opponent, at_home, scored, allowed``."""
    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"), F.lit(int(own == "home")).alias("at_home"),
                        F.col(f"{own}_points").alias("scored"), F.col(f"{other}_points").alias("allowed"))
    return games.select("season", F.inline(F.array(side("home", "away"), side("away", "home"))))


def _start(pairings: DataFrame) -> DataFrame:
    """Every team's games and its points above the season's levels, which are the first residuals."""
    teams = pairings.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("home", "away", "scored_home", "scored_away", "allowed")])
    levels = teams.groupBy("season").agg((F.sum("scored_home") / F.sum("home")).alias("home_level"),
                                         (F.sum("scored_away") / F.sum("away")).alias("away_level"))
    centred = teams.join(F.broadcast(levels), "season")  # one row per season
    scored = F.col("scored_home") + F.col("scored_away") - F.col("home") * F.col("home_level") - F.col("away") * F.col("away_level")
    allowed = F.col("allowed") - F.col("away") * F.col("home_level") - F.col("home") * F.col("away_level")
    zeros = [F.lit(0.0).alias(f"{v}_{c}") for v in ("x", "p", "s") for c in ("off", "def")]
    return centred.select(*KEY, "home", "away", scored.alias("r_off"), (-allowed).alias("r_def"), *zeros)


def _with_products(state: DataFrame, pairings: DataFrame) -> DataFrame:
    """Add ``u``, the residuals over the number of games, and ``w``, their product with the equations but for the season's levels."""
    weight = F.col("home") + F.col("away") + 1
    state = state.withColumns({"u_off": F.col("r_off") / weight, "u_def": F.col("r_def") / weight})
    n = F.col("home") + F.col("away")
    # Two teams have met as often from either side, so each team can add to its opponents' sums.
    sent = pairings.select(*KEY, "opponent", n.alias("n")).join(state.select(*KEY, "u_off", "u_def"), KEY)
    met = sent.groupBy("season", F.col("opponent").alias("team")).agg(
        F.sum(F.col("n") * F.col("u_off")).alias("met_off"), F.sum(F.col("n") * F.col("u_def")).alias("met_def"))
    return state.join(met, KEY).withColumns(
        {"w_off": F.col("r_off") - F.col("met_def"), "w_def": F.col("r_def") - F.col("met_off")}).drop("met_off", "met_def")


def _season_sums(state: DataFrame) -> DataFrame:
    def dot(a: str, b: str):
        return F.sum(F.col(f"{a}_off") * F.col(f"{b}_off") + F.col(f"{a}_def") * F.col(f"{b}_def"))
    return state.groupBy("season").agg(
        F.sum("home").alias("games"), dot("r", "r").alias("rr"), dot("r", "u").alias("ru"), dot("u", "w").alias("uw"),
        F.sum(F.col("home") * F.col("u_off") - F.col("away") * F.col("u_def")).alias("home_sum"),
        F.sum(F.col("away") * F.col("u_off") - F.col("home") * F.col("u_def")).alias("away_sum"))


def _advance(state: DataFrame, steps: DataFrame) -> DataFrame:
    """One step of conjugate gradients, with each season's step lengths."""
    state = state.join(F.broadcast(steps), "season")  # one row per season
    levels = {"off": -F.col("home") * F.col("home_mean") - F.col("away") * F.col("away_mean"),
              "def": F.col("away") * F.col("home_mean") + F.col("home") * F.col("away_mean")}
    moved = []
    for c, level in levels.items():
        p = F.col(f"u_{c}") + F.col("beta") * F.col(f"p_{c}")
        s = F.col(f"w_{c}") + level + F.col("beta") * F.col(f"s_{c}")
        moved += [p.alias(f"p_{c}"), s.alias(f"s_{c}"), (F.col(f"x_{c}") + F.col("alpha") * p).alias(f"x_{c}"),
                  (F.col(f"r_{c}") - F.col("alpha") * s).alias(f"r_{c}")]
    return state.select(*KEY, "home", "away", *moved)


def adjusted_strength(games: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``season, team, games, offense, defense, rating`` for every team with a game; higher is better in all three.

    ``games`` has ``season``, two different teams and both scores in every row.
    """
    spark = games.sparkSession
    folder = fresh_output_dir(spark, "team-strength")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    home = F.col("at_home")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairings = _sides(games).repartition(partitions, *KEY).groupBy(*KEY, "opponent").agg(
        F.sum(home).alias("home"), F.sum(1 - home).alias("away"), F.sum(home * F.col("scored")).alias("scored_home"),
        F.sum((1 - home) * F.col("scored")).alias("scored_away"), F.sum("allowed").alias("allowed")).persist()
    state = _start(pairings)
    last: dict[int, tuple[float, float]] = {}
    step = 0
    while True:
        state = stored(_with_products(state, pairings), f"step-{step}")
        steps = []
        for t in _season_sums(state).collect():
            # The equations' smallest eigenvalue is at least 1, so the residuals' length bounds the error.
            if math.sqrt(t.rr) <= tolerance:
                steps.append((t.season, 0.0, 0.0, 0.0, 0.0))
                continue
            uw = t.uw - (t.home_sum ** 2 + t.away_sum ** 2) / t.games
            ru, alpha = last.get(t.season, (math.inf, 1.0))
            beta = t.ru / ru
            alpha = t.ru / (uw - beta * t.ru / alpha)
            last[t.season] = (t.ru, alpha)
            steps.append((t.season, alpha, beta, t.home_sum / t.games, t.away_sum / t.games))
        if not any(alpha for _, alpha, *_ in steps):
            break
        state = _advance(state, spark.createDataFrame(steps, "season int, alpha double, beta double, home_mean double, away_mean double"))
        step += 1
    pairings.unpersist()
    return state.select("season", "team", (F.col("home") + F.col("away")).alias("games"), F.col("x_off").alias("offense"),
                        F.col("x_def").alias("defense"), (F.col("x_off") + F.col("x_def")).alias("rating"))
