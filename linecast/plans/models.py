"""Model jobs: tuning, the calibrated holdout model, walk-forward predictions,
feature importance, scoring of upcoming games and the full evaluation run.

All jobs start from :class:`ModelRows`: the feature table numbered in kick-off
order (``seq``), with the 74 inputs assembled into one vector. Its lineage is
cut by a reliable checkpoint before any fit and the rows are cached, so the
many fits re-read neither the feeds nor the feature plan.

Splits follow time: the holdout trains on the earliest 80 percent of rows;
each calibrated model uses three expanding time folds over its training rows;
walk-forward tests each season on a model trained only on earlier seasons.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.operators import backtest, metrics
from linecast.operators.boosting import (
    DEFAULT_CONCURRENT_FITS, FEATURES, HOLDOUT_SETTINGS, TARGET, WALK_FORWARD_SETTINGS, TreeSettings,
    assemble, fit_calibrated, fit_members, run_concurrently, tuning_grid, with_calibrated_probability,
)
from linecast.operators.ordering import fold_bounds, holdout_split, positions
from linecast.operators.tree_boosting import BoostedTrees, fit_together, fit_trees, with_probabilities
from linecast.plans.features import (
    LABEL, MODEL_INPUTS, FeatureInputs, TrainingInputs, feature_table, upcoming_features,
)
from linecast.plans.scoring import season_model_metrics
from linecast.plans.splits import MIN_FOLD_TRAIN_ROWS, tuning_window, walk_forward_folds
from linecast.session import fresh_output_dir
from linecast.sources.sinks import read_by_season, write_by_season

PREDICTION_COLUMNS = ("game_id", "season", "went_over", "p")
TRAIN_SHARE = 0.8
ROWS_PER_PARTITION = 50_000


class ModelRows:
    """The modelled games in kick-off order with assembled inputs, cached once."""

    def __init__(self, table: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION):
        ordered = positions(table, ["date", "game_id"])
        self.n = int(ordered.count())
        # Boosting runs several small jobs per tree; partitions sized by row
        # count keep each task worthwhile at any scale.
        self.parts = max(1, math.ceil(self.n / rows_per_partition))
        assembled = assemble(ordered.select("game_id", "season", "date", "seq", LABEL,
                                            *MODEL_INPUTS), MODEL_INPUTS, LABEL)
        self.rows = (assembled.select("game_id", "season", "date", "seq", LABEL, FEATURES, TARGET)
                     .repartition(self.parts).persist())
        self.rows.count()

    @classmethod
    def build(cls, inputs: FeatureInputs | TrainingInputs) -> "ModelRows":
        return cls(feature_table(inputs))

    def __enter__(self) -> "ModelRows":
        return self

    def __exit__(self, *error) -> None:
        self.release()

    @property
    def train_rows(self) -> int:
        return int(TRAIN_SHARE * self.n)

    def train(self) -> DataFrame:
        return self.rows.where(F.col("seq") < self.train_rows)

    def test(self) -> DataFrame:
        return self.rows.where(F.col("seq") >= self.train_rows)

    def sized(self, df: DataFrame) -> DataFrame:
        """``df`` (a subset of the rows) in the row-count-sized number of partitions."""
        return df.coalesce(self.parts)

    def release(self) -> None:
        self.rows.unpersist()


def tune_hyperparameters(model_rows: ModelRows, grid: list[TreeSettings] | None = None) -> DataFrame:
    """Validation AUC of every grid setting on the tuning window, the best one marked.

    Fits use rows with role 'fit' or 'both' and are scored on rows with role
    'validate' or 'both'; ``in_sample`` says that validation reused the fitting
    rows (small windows). The best row has the highest AUC, ties going to the
    earliest setting in grid order.
    """
    grid = grid or tuning_grid()
    spark = model_rows.rows.sparkSession
    split = holdout_split(model_rows.rows.select("game_id", "season", "seq"), model_rows.n,
                          TRAIN_SHARE)
    window = tuning_window(split).select("game_id", "role")
    roles = model_rows.rows.join(window, "game_id", "inner")
    fit_rows = model_rows.sized(roles.where(F.col("role").isin("fit", "both"))).persist()
    validate_rows = model_rows.sized(roles.where(F.col("role").isin("validate", "both")).select(
        LABEL, FEATURES)).persist()
    in_sample = roles.where(F.col("role") == "both").limit(1).count() > 0

    fitted = fit_together(fit_rows, [(F.lit(True), s) for s in grid], FEATURES, TARGET)
    fit_rows.unpersist()
    # The exact AUC reads the scores several times.
    scored = with_probabilities(fitted, validate_rows, FEATURES, "p").select(
        F.posexplode("p").alias("setting", "p"), LABEL).persist()
    auc = metrics.roc_auc(scored, ["setting"]).select("setting", "auc")
    settings = spark.createDataFrame(
        [(k, s.max_depth, float(s.learning_rate), float(s.min_child_weight))
         for k, s in enumerate(grid)],
        "setting int, max_depth int, learning_rate double, min_child_weight double")
    # One row per grid setting: a window over the whole (tiny) grid is fine.
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("setting"))
    scored_grid = (settings.join(auc, "setting", "left")
                   .withColumn("best", F.row_number().over(order) == 1)
                   .orderBy("setting")
                   .select("max_depth", "learning_rate", "min_child_weight", "auc", "best",
                           F.lit(in_sample).alias("in_sample")))
    # The candidate scores are the whole result (one row per setting), so they
    # are materialised and the cached rows released.
    result = spark.createDataFrame(scored_grid.collect(), scored_grid.schema)
    scored.unpersist()
    validate_rows.unpersist()
    return result


def best_settings(tuned: DataFrame, trees: int = HOLDOUT_SETTINGS.trees) -> TreeSettings:
    """The settings of the row marked best, with ``trees`` trees."""
    row = tuned.where(F.col("best")).first()
    return TreeSettings(int(row.max_depth), float(row.learning_rate),
                        float(row.min_child_weight), trees)


def holdout_predictions(model_rows: ModelRows, settings: TreeSettings = HOLDOUT_SETTINGS,
                        workers: int = DEFAULT_CONCURRENT_FITS, tune: bool = False,
                        grid: list[TreeSettings] | None = None) -> DataFrame:
    """Calibrated probabilities for the test rows, from a model of the training rows.

    With ``tune`` the settings are the best of the tuning grid (keeping
    ``settings.trees`` trees) instead of ``settings``.
    """
    if tune:
        settings = best_settings(tune_hyperparameters(model_rows, grid), settings.trees)
    members = fit_calibrated(model_rows.train(), model_rows.train_rows, settings,
                             workers=workers)
    return with_calibrated_probability(members, model_rows.test()).select(*PREDICTION_COLUMNS)


def _season_folds(model_rows: ModelRows, folds: list) -> list[tuple[int, Column, Column]]:
    """Per test season, the (train, calibrate) conditions of the three time folds over its training rows (earlier seasons).

    When earlier seasons form a prefix of the kick-off order, ``seq`` already ranks
    them; otherwise the folds' bounds are looked up among the renumbered rows.
    """
    spans = {r.season: (r.hi, r.n) for r in model_rows.rows.where(F.col("season").isNotNull())
             .groupBy("season").agg(F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).collect()}
    out, seq = [], F.col("seq")
    for fold in folds:
        earlier = [v for season, v in spans.items() if season < fold.test_season]
        own, bounds = F.col("season") < fold.test_season, fold_bounds(int(fold.train_rows))
        if max(hi for hi, _ in earlier) != sum(n for _, n in earlier) - 1:
            ranked = positions(model_rows.rows.where(own).select("date", "game_id", "seq"), ["date", "game_id"], "rank")
            at = {r["rank"]: r.seq for r in ranked.where(F.col("rank").isin([x for b in bounds for x in b[1:]])).collect()}
            bounds = [(k, *(at.get(x, model_rows.n) for x in b)) for k, *b in bounds]
        out += [(fold.test_season, own & (seq < start), own & (seq >= start) & (seq < end)) for _, start, end in bounds]
    return out


def walk_forward_predictions(model_rows: ModelRows,
                             settings: TreeSettings = WALK_FORWARD_SETTINGS,
                             min_train: int = MIN_FOLD_TRAIN_ROWS,
                             workers: int = DEFAULT_CONCURRENT_FITS) -> DataFrame:
    """Each kept season scored by a calibrated model trained only on earlier seasons.

    The members of all seasons grow together, each from its own rows.
    """
    folds = walk_forward_folds(model_rows.rows, min_train).orderBy("test_season").collect()
    tasks = _season_folds(model_rows, folds)
    members = defaultdict(list)
    fitted = fit_members(model_rows.rows, [t[1:] for t in tasks], settings, workers) if tasks else []
    for (season, *_), member in zip(tasks, fitted):
        members[season].append(member)
    parts = [with_calibrated_probability(members[f.test_season],
                                         model_rows.rows.where(F.col("season") == f.test_season))
             .select(*PREDICTION_COLUMNS) for f in folds]
    if not parts:
        return model_rows.rows.sparkSession.createDataFrame(
            [], "game_id long, season int, went_over int, p double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Write predictions partitioned by season and read them back."""
    write_by_season(predictions, path)
    spark = predictions.sparkSession
    return read_by_season(spark, path, predictions.select(*PREDICTION_COLUMNS).schema)


def uncalibrated_model(model_rows: ModelRows, settings: TreeSettings = HOLDOUT_SETTINGS) -> BoostedTrees:
    """The boosted trees alone, fitted on the training rows."""
    return fit_trees(model_rows.train(), settings, FEATURES, TARGET)


def feature_importance(model_rows: ModelRows, settings: TreeSettings = HOLDOUT_SETTINGS,
                       top: int = 10) -> DataFrame:
    """The ``top`` inputs by importance in an uncalibrated model of the training rows.

    An input's importance is the mean gain of its splits; importances sum to 1
    over all inputs, and ties go to the earlier input in table order.
    """
    values = uncalibrated_model(model_rows, settings).importance(len(MODEL_INPUTS))
    shares = list(zip(MODEL_INPUTS, values.tolist()))
    ranked = sorted(enumerate(shares), key=lambda item: (-item[1][1], item[0]))[:top]
    return model_rows.rows.sparkSession.createDataFrame(
        [(rank + 1, name, share) for rank, (_, (name, share)) in enumerate(ranked)],
        "rank int, feature string, importance double")


def score_upcoming(inputs: FeatureInputs, model_rows: ModelRows,
                   settings: TreeSettings = HOLDOUT_SETTINGS, history_before=None,
                   workers: int = DEFAULT_CONCURRENT_FITS) -> DataFrame:
    """Calibrated over probabilities for upcoming games.

    The model is fitted on every modelled game, or with ``history_before``
    (a timestamp) only on those dated before it. Inputs of the upcoming games
    come from labelled history before their own kick-off.
    """
    upcoming = upcoming_features(inputs)
    history = model_rows.rows
    n = model_rows.n
    if history_before is not None:
        history = history.where(F.col("date") < F.lit(history_before))
        n = int(history.count())
    members = fit_calibrated(history, n, settings, workers=workers)
    scored = with_calibrated_probability(members, assemble(upcoming, MODEL_INPUTS, label=None))
    return scored.select("game_id", "season", "ou_line", "p",
                         (F.col("p") > 0.5).cast("int").alias("predicted"))


def evaluation_report(predictions: DataFrame) -> DataFrame:
    """Per run and season (season NULL: all seasons pooled), model metrics and the sweep."""
    quality = season_model_metrics(predictions)
    per_season = backtest.threshold_sweep(predictions)
    pooled = backtest.threshold_sweep(predictions, group=("run_name",)).withColumn(
        "season", F.lit(None).cast("int"))
    sweep = per_season.unionByName(pooled)
    key = F.coalesce(F.col("season"), F.lit(-1))
    return (quality.withColumn("_k", key)
            .join(sweep.withColumn("_k", key).drop("season"), ["run_name", "_k"], "inner")
            .drop("_k")
            .select("run_name", "season", "n", "base_rate", "accuracy", "auc", "brier",
                    "threshold", *backtest.SUMMARY_COLUMNS))


def write_diagnostics(scored: DataFrame, importance: DataFrame, output_dir: str) -> None:
    """Write calibration, histogram and density per run, and the importance of inputs, as Parquet."""
    for name, table in (("calibration", metrics.calibration_curve(scored, ["run_name"])),
                        ("histogram", metrics.probability_histogram(scored, ["run_name"])),
                        ("density", metrics.probability_density(scored, ["run_name"])),
                        ("importance", importance)):
        table.write.mode("overwrite").parquet(f"{output_dir}/{name}")


def model_evaluation_run(spark: SparkSession, inputs: FeatureInputs | TrainingInputs, output_dir: str,
                         tune: bool = True, grid: list[TreeSettings] | None = None,
                         holdout_settings: TreeSettings = HOLDOUT_SETTINGS,
                         walk_forward_settings: TreeSettings = WALK_FORWARD_SETTINGS,
                         workers: int = DEFAULT_CONCURRENT_FITS) -> DataFrame:
    """Build features, tune, fit the calibrated holdout model, walk forward, and report.

    With ``tune`` the holdout model takes the best grid setting (with the
    holdout tree count); walk-forward keeps its own fixed settings. Holdout and
    walk-forward predictions and their diagnostics are written under
    ``output_dir``, and the report is computed from the written predictions.
    """
    with ModelRows.build(inputs) as rows:
        if tune:
            holdout_settings = best_settings(tune_hyperparameters(rows, grid), holdout_settings.trees)
        holdout, walk, importance = run_concurrently(lambda step: step(), [
            lambda: write_predictions(holdout_predictions(rows, holdout_settings, workers), f"{output_dir}/holdout_predictions"),
            lambda: write_predictions(walk_forward_predictions(rows, walk_forward_settings, workers=workers),
                                      f"{output_dir}/walk_forward_predictions"),
            lambda: feature_importance(rows, holdout_settings, top=len(MODEL_INPUTS))])
    scored = (holdout.withColumn("run_name", F.lit("holdout"))
              .unionByName(walk.withColumn("run_name", F.lit("walk_forward"))))
    write_diagnostics(scored, importance, output_dir)
    return evaluation_report(scored)


# Query entry points over a folder of landed tables.

def tune_hyperparameters_query(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC of the 27 grid settings on the tuning window, best one marked."""
    with ModelRows.build(FeatureInputs.read(spark, root)) as rows:
        return tune_hyperparameters(rows)


def holdout_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated over probabilities for the chronological test split (untuned settings)."""
    with ModelRows.build(FeatureInputs.read(spark, root)) as rows:
        return holdout_predictions(rows).checkpoint()


def walk_forward_predictions_query(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample over probabilities season by season, written by season and read back."""
    with ModelRows.build(FeatureInputs.read(spark, root)) as rows:
        return write_predictions(walk_forward_predictions(rows), fresh_output_dir(spark, "walk-forward-predictions"))


def boosted_tree_model_query(spark: SparkSession, root: str) -> DataFrame:
    """The trees of the uncalibrated training-split model, one row per node."""
    with ModelRows.build(FeatureInputs.read(spark, root)) as rows:
        return uncalibrated_model(rows).table(spark, list(MODEL_INPUTS))


def top_feature_importance_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten most important inputs of the uncalibrated training-split model."""
    with ModelRows.build(FeatureInputs.read(spark, root)) as rows:
        return feature_importance(rows)


def score_upcoming_games_query(spark: SparkSession, root: str) -> DataFrame:
    """Over probabilities for unplayed games with a line, from a model of all history."""
    inputs = FeatureInputs.read(spark, root)
    with ModelRows.build(inputs) as rows:
        return score_upcoming(inputs, rows).checkpoint()


def model_evaluation_run_query(spark: SparkSession, root: str) -> DataFrame:
    """Tune, fit the holdout model, walk forward and report metrics and backtests."""
    return model_evaluation_run(spark, FeatureInputs.read(spark, root),
                                fresh_output_dir(spark, "model-evaluation"))
