"""Reports over stored model scores: metrics, calibration, distributions and backtests.

Scored rows are the stored predictions with a probability, each stored row
counted once, joined to the labelled games on ``game_id`` for the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import utc_day
from linecast.operators import backtest, metrics
from linecast.operators.quotes import explode_quotes, total_range
from linecast.plans.datasets import labelled_games
from linecast.sources.tables import read_table


def scored_rows(model_scores: DataFrame, labelled: DataFrame, game_columns: Sequence[str] = ()) -> DataFrame:
    """``run_name, game_id, season, p, went_over`` and ``game_columns`` per stored score with a label.

    Rows that repeat a stored score whole count once. Scores are dealt by game
    first, so that one shuffle serves both the repeats and the join.
    """
    scores = (model_scores.where(F.col("p").isNotNull())
              .select("score_id", "run_name", "game_id", "season", "p")
              .repartition("game_id").distinct())
    labels = labelled.select("game_id", "went_over", *game_columns)
    return scores.join(labels, "game_id", "inner").select(
        "run_name", "game_id", "season", "p", "went_over", *game_columns)


def read_scored(spark: SparkSession, root: str, game_columns: Sequence[str] = ()) -> DataFrame:
    labelled = labelled_games(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))
    return scored_rows(read_table(spark, root, "model_scores"), labelled, game_columns)


def season_model_metrics(scored: DataFrame) -> DataFrame:
    """Per run and season (and pooled per run, season NULL): n, base rate, accuracy, AUC, Brier."""
    keyed = scored.select("run_name", F.explode(F.array(
        F.struct(F.col("season").alias("season"), F.lit(False).alias("pooled")),
        F.struct(F.lit(None).cast("int").alias("season"), F.lit(True).alias("pooled")),
    )).alias("k"), "p", "went_over").select("run_name", "k.season", "k.pooled", "p", "went_over")
    # All metrics follow from the overs and unders per distinct score. Pooled rows
    # carry a NULL season, so groups use a non-null stand-in for it.
    group = ["run_name", "pooled", "season_key"]
    counts = metrics.class_counts(keyed.withColumn("season_key", F.coalesce("season", F.lit(0))), group)
    p, pos, neg, n = F.col("p"), F.col("pos"), F.col("neg"), F.sum(F.col("pos") + F.col("neg"))
    return metrics.with_pair_credit(counts, group).groupBy(*group).agg(
        n.alias("n"),
        (F.sum(pos) / n).alias("base_rate"),
        (F.sum(F.when(p > 0.5, pos).otherwise(neg)) / n).alias("accuracy"),
        metrics.credited_area().alias("auc"),
        (F.sum(pos * F.pow(p - 1, 2) + neg * F.pow(p, 2)) / n).alias("brier"),
    ).select("run_name", F.when(~F.col("pooled") & (F.col("season_key") != 0), F.col("season_key")).alias("season"),
             "n", "base_rate", "accuracy", "auc", "brier")


def expected_value_query(spark: SparkSession, root: str) -> DataFrame:
    """Expected profit of an over bet and an under bet for every stored score."""
    return backtest.with_expected_value(read_scored(spark, root)).select(
        "run_name", "game_id", "season", "p", "went_over", "ev_over", "ev_under")


def bet_ledger_query(spark: SparkSession, root: str) -> DataFrame:
    """The side bet, its outcome and payout per stored score at the default threshold."""
    return backtest.bet_ledger(read_scored(spark, root))


def backtest_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Bets, profit, ROI, win rates and intervals per run and season."""
    return backtest.backtest_summary(read_scored(spark, root))


def threshold_sweep_query(spark: SparkSession, root: str) -> DataFrame:
    """The backtest summary at each sweep threshold per run and season."""
    return backtest.threshold_sweep(read_scored(spark, root))


def walk_forward_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Bets, wins, profit and ROI pooled over seasons per run and threshold."""
    return backtest.pooled_summary(read_scored(spark, root))


def best_threshold_per_season_query(spark: SparkSession, root: str) -> DataFrame:
    """The sweep threshold with the highest ROI per run and season."""
    return backtest.best_threshold(backtest.threshold_sweep(read_scored(spark, root)))


def bankroll_curve_query(spark: SparkSession, root: str) -> DataFrame:
    """Balance and drawdown per run, sweep threshold and day."""
    return backtest.bankroll_curve(read_scored(spark, root, ["date"]).withColumn("day", utc_day("date")))


def line_shopping_backtest_query(spark: SparkSession, root: str) -> DataFrame:
    """Profit at the closing total and at the best total offered, per run, season and threshold."""
    offers = total_range(explode_quotes(read_table(spark, root, "game_lines")))
    return backtest.line_shopping(read_scored(spark, root, ["total_points", "ou_line"]).join(offers, "game_id"))


def accuracy_base_rate_query(spark: SparkSession, root: str) -> DataFrame:
    """Scored games, over share and accuracy per run and season."""
    return metrics.accuracy_base_rate(read_scored(spark, root))


def roc_auc_query(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area per run and season."""
    return metrics.roc_auc(read_scored(spark, root))


def approximate_roc_auc_query(spark: SparkSession, root: str) -> DataFrame:
    """ROC area per run and season within a stated error, for very large score sets."""
    return metrics.approximate_roc_auc(read_scored(spark, root))


def brier_score_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of the probability per run and season."""
    return metrics.brier_score(read_scored(spark, root))


def season_model_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Games, over rate, accuracy, AUC and Brier per run and season, and pooled."""
    return season_model_metrics(read_scored(spark, root))


def calibration_curve_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean probability and observed over share in ten probability bins."""
    return metrics.calibration_curve(read_scored(spark, root))


def probability_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """Probability counts in 25 equal bins per run and season."""
    return metrics.probability_histogram(read_scored(spark, root))


def probability_density_query(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of the probabilities on a 200-point grid."""
    return metrics.probability_density(read_scored(spark, root))
