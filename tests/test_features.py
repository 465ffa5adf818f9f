import tempfile

import pytest
from pyspark.sql import functions as F

from linecast.functions.columns import kickoff_timestamp
from linecast.plans import datasets, features
from linecast.sources.tables import read_table

QUERIES = [
    ("team_game_rows", features.team_game_rows_query),
    ("rolling_team_form", features.rolling_team_form_query),
    ("min_history_games", features.min_history_games_query),
    ("team_season_snapshot", features.team_season_snapshot_query),
    ("prior_season_ratings", features.prior_season_ratings_query),
    ("form_matchup_features", features.form_matchup_features_query),
    ("rating_matchup_features", features.rating_matchup_features_query),
    ("feature_table", features.feature_table_query),
]


def test_feature_table_shape(spark, small_root):
    df = features.feature_table_query(spark, small_root)
    assert len(features.FEATURE_TABLE_COLUMNS) == 76
    assert len(features.MODEL_INPUTS) == 74
    assert df.columns == ["game_id", "date", *features.FEATURE_TABLE_COLUMNS]


def _features_before(inputs, cutoff):
    table = features.feature_table(inputs)
    return table.where(F.col("date") < F.lit(cutoff))


def test_later_scores_never_change_earlier_features(spark, small_root):
    inputs = features.FeatureInputs.read(spark, small_root)
    kickoff = kickoff_timestamp("start_date")
    cutoff = inputs.games.select(F.percentile_approx(kickoff, 0.5)).first()[0]
    # Every game from the cut-off on gets three more home points; this can
    # create or remove pushes, but only at or after the cut-off.
    changed_games = inputs.games.withColumn(
        "home_points",
        F.when(kickoff >= F.lit(cutoff), F.col("home_points") + 3).otherwise(F.col("home_points")))
    changed = features.FeatureInputs(changed_games, inputs.game_lines, inputs.team_game_stats,
                                     inputs.sp_ratings, inputs.fpi_ratings)
    before = _features_before(inputs, cutoff)
    after = _features_before(changed, cutoff)
    assert before.count() > 0
    assert before.exceptAll(after).count() == 0
    assert after.exceptAll(before).count() == 0


def test_feature_table_does_not_depend_on_partitioning(spark, small_root):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = features.feature_table(features.FeatureInputs.read(spark, small_root)).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = features.feature_table(features.FeatureInputs.read(spark, small_root)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(few) == sorted(many)


def test_a_training_dataset_without_ratings_gives_zero_ratings(spark, small_root):
    games = datasets.training_dataset(read_table(spark, small_root, "games"), read_table(spark, small_root, "game_lines"))
    table = features.feature_table(features.TrainingInputs(games))
    assert table.count() > 0
    assert table.where("home_sp_rating <> 0 or away_fpi <> 0 or home_avg_ppa_off <> 0").count() == 0
