"""Checks of the modelled games: inputs that were received too late, and inputs that drift from season to season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import usable_key
from linecast.operators.dedup import first_arrival
from linecast.operators.drift import season_drift
from linecast.operators.form import latest_before
from linecast.operators.quotes import closing_line, explode_quotes
from linecast.plans.datasets import label, regular_first_arrival
from linecast.plans.features import MODEL_INPUTS, FeatureInputs, feature_table
from linecast.plans.splits import walk_forward_folds
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table


def lookahead_audit(games: DataFrame, game_lines: DataFrame, team_game_stats: DataFrame, minimum_history: int = 2) -> DataFrame:
    """For each modelled game, how many of its inputs rest on rows received at or after its kick-off.

    ``late_line`` tells of the game's own closing line. ``late_results`` and ``late_stats`` count the games of both teams' form whose
    result or line, or whose efficiency of that team, came too late; a game in the form of both teams counts twice. ``complete_at`` is when
    the last of all these rows was received. Ratings have no time of receipt and don't count.
    """
    checkpoint_dir(games.sparkSession)
    lines = closing_line(explode_quotes(game_lines, ["received_at"]), keep=["received_at"]).withColumnRenamed("received_at", "line_at")
    lined = regular_first_arrival(games).join(lines, "game_id")
    # Both the games and their teams' form are read from these rows.
    labelled = label(lined, ("received_at", "line_at")).where("date IS NOT NULL").checkpoint()

    stats = first_arrival(team_game_stats.where(usable_key("game_id", "team")), ["game_id", "team"]).select(
        "game_id", "team", F.col("received_at").alias("stats_at"))
    rows = labelled.select("game_id", "date", F.greatest("received_at", "line_at").alias("result_at"),
                           F.explode(F.array("home_team", "away_team")).alias("team")).join(stats, ["game_id", "team"], "left")
    form = latest_before(rows, F.struct("date", "game_id", "result_at", "stats_at")).where(F.size("h") >= minimum_history)
    late = form.select("team", "date", F.struct(
        F.size(F.filter("h", lambda x: x["result_at"] >= F.col("date"))).alias("results"),
        F.size(F.filter("h", lambda x: x["stats_at"] >= F.col("date"))).alias("stats"),
        F.array_max(F.transform("h", lambda x: F.greatest(x["result_at"], x["stats_at"]))).alias("complete_at")).alias("form"))
    for side in ("home", "away"):
        labelled = labelled.join(late.withColumnsRenamed({"team": f"{side}_team", "form": side}), [f"{side}_team", "date"])
    return labelled.select(
        "game_id", "season", "date", (F.col("line_at") >= F.col("date")).alias("late_line"),
        (F.col("home.results") + F.col("away.results")).alias("late_results"),
        (F.col("home.stats") + F.col("away.stats")).alias("late_stats"),
        F.greatest("line_at", "home.complete_at", "away.complete_at").alias("complete_at"))


def lookahead_audit_query(spark: SparkSession, root: str) -> DataFrame:
    """Modelled games with the number of inputs that were received only after kick-off."""
    return lookahead_audit(*[read_table(spark, root, name) for name in ("games", "game_lines", "team_game_stats")])


DRIFT_SCHEMA = "test_season int, feature string, train_mean double, test_mean double, ks double"


def feature_drift(table: DataFrame) -> DataFrame:
    """For each walk-forward season and model input: its means and its largest distance from the earlier seasons' values."""
    folds = [(r.test_season, r.train_rows, r.test_rows) for r in walk_forward_folds(table).collect()]  # one row per season
    if not folds:
        return table.sparkSession.createDataFrame([], DRIFT_SCHEMA)
    return season_drift(table, MODEL_INPUTS, folds)


def feature_drift_report_query(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input of a test season has moved from the seasons that its model is trained on."""
    return feature_drift(feature_table(FeatureInputs.read(spark, root)).checkpoint())
