"""The model feature table and the intermediate tables it is built from.

Plan: labelled games -> both sides' rows -> rolling form per team and instant
-> both sides' form on the game row -> at least two history games each ->
prior-season ratings of both sides -> matchup features. The result is 76
columns (74 model inputs, ``season`` and the label ``went_over``), keyed by
``game_id`` with the kick-off ``date`` carried along; neither is a model input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import kickoff_timestamp
from linecast.operators.flatten import flat_advanced_stats, flat_fpi_ratings, flat_sp_ratings
from linecast.operators.form import (
    FORM_COLUMNS, attach_form, form_before, history_at_instants, min_history, rolling_team_form,
    team_game_rows,
)
from linecast.operators.matchup import (
    FORM_FEATURES, RATING_FEATURES, with_form_features, with_rating_features,
)
from linecast.operators.snapshot import (
    SNAPSHOT_VALUES, attach_prior_season, prior_columns, team_season_snapshot,
)
from linecast.plans.datasets import (
    EFFICIENCY_GROUP, FPI_GROUP, SP_GROUP, games_with_closing_line, labelled_games,
)
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

_SIDE_FORM = ("avg_pts", "avg_pts_allowed", "avg_total", "std_total")

# Model inputs in their table order; ``season`` and ``went_over`` sit among
# them in the table but are not inputs.
FEATURE_TABLE_COLUMNS = (
    "ou_line", "spread", "season",
    *[f"home_{c}" for c in _SIDE_FORM], *[f"away_{c}" for c in _SIDE_FORM],
    "combined_avg_total",
    "home_avg_residual_total", "home_over_rate_last5",
    "away_avg_residual_total", "away_over_rate_last5",
    "diff_avg_residual_total", "diff_over_rate_last5",
    "off_def_mismatch_home_off_away_def", "off_def_mismatch_away_off_home_def",
    "home_avg_ppa_off", "home_avg_success_rate", "home_avg_ppa_def",
    "away_avg_ppa_off", "away_avg_success_rate", "away_avg_ppa_def",
    "mismatch_home_off_vs_away_def_ppa", "mismatch_away_off_vs_home_def_ppa",
    "mismatch_success_rate",
    *[f"home_{v}" for v in SNAPSHOT_VALUES[:7]], *[f"away_{v}" for v in SNAPSHOT_VALUES[:7]],
    *RATING_FEATURES[:6],
    *[f"home_{v}" for v in SNAPSHOT_VALUES[7:]], *[f"away_{v}" for v in SNAPSHOT_VALUES[7:]],
    *RATING_FEATURES[6:],
    "went_over", "pace_factor",
)
MODEL_INPUTS = tuple(c for c in FEATURE_TABLE_COLUMNS if c not in ("season", "went_over"))
LABEL = "went_over"


@dataclass
class FeatureInputs:
    """The tables the feature plan reads; the rating and stat tables may be ``None``."""

    games: DataFrame
    game_lines: DataFrame
    team_game_stats: DataFrame | None = None
    sp_ratings: DataFrame | None = None
    fpi_ratings: DataFrame | None = None
    _labelled: DataFrame | None = field(default=None, init=False, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "FeatureInputs":
        return cls(*(read_table(spark, root, t) for t in
                     ("games", "game_lines", "team_game_stats", "sp_ratings", "fpi_ratings")))

    def labelled(self) -> DataFrame:
        """The labelled games, computed once and checkpointed.

        Form (both sides), snapshots (both sides) and the game rows all read
        them; one checkpoint (one narrow row per game) replaces five
        deduplications of games and quotes and cuts the lineage there.
        """
        if self._labelled is None:
            checkpoint_dir(self.games.sparkSession)
            self._labelled = labelled_games(self.games, self.game_lines).checkpoint(eager=True)
        return self._labelled

    def team_rows(self) -> DataFrame:
        stats = flat_advanced_stats(self.team_game_stats) if self.team_game_stats is not None else None
        return team_game_rows(self.labelled(), stats)

    def snapshot(self) -> DataFrame:
        sp = flat_sp_ratings(self.sp_ratings) if self.sp_ratings is not None else None
        fpi = flat_fpi_ratings(self.fpi_ratings) if self.fpi_ratings is not None else None
        return team_season_snapshot(self.labelled(), sp, fpi)


class TrainingInputs:
    """The same intermediate tables from a training dataset, for instance one loaded from CSV.

    Efficiency and same-season ratings stand on the dataset's game rows; column groups that
    it lacks count as missing ratings or stats.
    """

    def __init__(self, training: DataFrame):
        checkpoint_dir(training.sparkSession)
        self.training = training.checkpoint()

    def labelled(self) -> DataFrame:
        total = F.col("home_points") + F.col("away_points")
        return self.training.where(total.cast("double") != F.col("ou_line")).select(
            "game_id", "season", "date", "home_team", "away_team", "home_points", "away_points",
            "ou_line", "spread", total.alias("total_points"),
            (total.cast("double") > F.col("ou_line")).cast("int").alias("went_over"))

    def _per_team(self, key: str, group: tuple[tuple[str, str], ...]) -> DataFrame | None:
        """One optional column group as a table of ``team`` and ``key``, or None if the dataset lacks it."""
        if f"home_{group[0][1]}" not in self.training.columns:
            return None
        sides = F.array(*[
            F.struct(F.col(f"{side}_team").alias("team"), *[F.col(f"{side}_{dst}").alias(src) for src, dst in group])
            for side in ("home", "away")])
        return self.training.select(key, F.inline(F.array_distinct(sides))).distinct()

    def team_rows(self) -> DataFrame:
        return team_game_rows(self.labelled(), self._per_team("game_id", EFFICIENCY_GROUP))

    def snapshot(self) -> DataFrame:
        return team_season_snapshot(self.labelled(), self._per_team("season", SP_GROUP),
                                    self._per_team("season", FPI_GROUP))


def games_with_form(inputs: FeatureInputs | TrainingInputs) -> DataFrame:
    """Dated labelled games with both sides' form statistics attached."""
    hist = history_at_instants(inputs.team_rows())
    dated = inputs.labelled().where(F.col("date").isNotNull())
    return attach_form(dated, hist)


def modelled_games(inputs: FeatureInputs | TrainingInputs, minimum_history: int = 2) -> DataFrame:
    """Labelled games whose both teams have enough history: the modelled rows."""
    return min_history(games_with_form(inputs), minimum_history)


def featurize(games: DataFrame, snapshot: DataFrame,
              columns: tuple[str, ...] = FEATURE_TABLE_COLUMNS) -> DataFrame:
    """``game_id``, ``date`` and ``columns`` for games that carry both sides' form.

    Prior-season ratings come from ``snapshot``; every feature is a double
    with missing values as 0.0, while ``season`` and the label keep their type.
    """
    rated = attach_prior_season(games, snapshot)
    featured = with_rating_features(with_form_features(rated))
    return featured.select(
        "game_id", "date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          if c not in ("season", LABEL) else F.col(c) for c in columns])


def feature_table(inputs: FeatureInputs | TrainingInputs, minimum_history: int = 2) -> DataFrame:
    """``game_id``, ``date`` and the 76 feature-table columns for each modelled game."""
    return featurize(modelled_games(inputs, minimum_history), inputs.snapshot())


def upcoming_games(inputs: FeatureInputs) -> DataFrame:
    """Dated regular-season games with a closing line and no result yet (a NULL score)."""
    lined = games_with_closing_line(inputs.games, inputs.game_lines)
    return lined.where(F.col("home_points").isNull() | F.col("away_points").isNull()).select(
        "game_id", "season", kickoff_timestamp("start_date").alias("date"),
        "home_team", "away_team",
        F.col("closing_total").alias("ou_line"), F.col("closing_spread").alias("spread"),
    ).where(F.col("date").isNotNull())


def upcoming_features(inputs: FeatureInputs, minimum_history: int = 2) -> DataFrame:
    """Model inputs of upcoming games whose teams both have enough labelled history.

    Form is read from labelled games strictly before each kick-off, and ratings
    from the previous season's snapshot, exactly as for the feature table.
    """
    games = upcoming_games(inputs)
    probes = games.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("date")),
        F.struct(F.col("away_team").alias("team"), F.col("date")))))
    form = form_before(inputs.team_rows(), probes)
    with_form = min_history(attach_form(games, form), minimum_history)
    return featurize(with_form, inputs.snapshot(), ("season", *MODEL_INPUTS))


# Query entry points over a folder of landed tables.

def team_game_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled game from each team's side, with its own efficiency."""
    return FeatureInputs.read(spark, root).team_rows()


def rolling_team_form_query(spark: SparkSession, root: str) -> DataFrame:
    """Each team-game row's form over its last five labelled games before kick-off."""
    return rolling_team_form(FeatureInputs.read(spark, root).team_rows())


def min_history_games_query(spark: SparkSession, root: str) -> DataFrame:
    """Labelled games whose both teams have at least two earlier games."""
    games = modelled_games(FeatureInputs.read(spark, root))
    return games.select("game_id", "season", "date", "went_over",
                        F.col("home_n_hist"), F.col("away_n_hist"))


def team_season_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    """One same-season rating row per team and season with a labelled game."""
    return FeatureInputs.read(spark, root).snapshot()


def prior_season_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    """Both sides' previous-season ratings on every labelled game, 0.0 where missing."""
    inputs = FeatureInputs.read(spark, root)
    rated = attach_prior_season(inputs.labelled(), inputs.snapshot())
    return rated.select("game_id", *prior_columns())


def form_matchup_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Home-versus-away form features and the pace factor per modelled game."""
    games = modelled_games(FeatureInputs.read(spark, root))
    return with_form_features(games).select("game_id", *FORM_FEATURES)


def rating_matchup_features_query(spark: SparkSession, root: str) -> DataFrame:
    """SP+ and FPI differences, blends, strength and balance per modelled game."""
    inputs = FeatureInputs.read(spark, root)
    rated = attach_prior_season(modelled_games(inputs), inputs.snapshot())
    return with_rating_features(rated).select("game_id", *RATING_FEATURES)


def feature_table_query(spark: SparkSession, root: str) -> DataFrame:
    """The 76-column model input table, keyed by ``game_id`` with ``date``."""
    return feature_table(FeatureInputs.read(spark, root))


__all__ = ["FORM_COLUMNS", "FeatureInputs", "TrainingInputs", "feature_table", "modelled_games", "MODEL_INPUTS"]
