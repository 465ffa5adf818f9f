"""Game-level datasets: the totals dataset, labelled games and the training dataset.

* ``totals_dataset``: regular-season games joined to their closing line with
  the total, the margin over the line, a push flag and the over/under result.
  Unplayed games appear with total 0.
* ``labelled_games``: played games with a line and no push, labelled 1 when
  the total went over.
* ``training_dataset``: played games with line, efficiency and same-season
  ratings for both sides, in a fixed column order.

Each is one lazy plan: the first-arrival windows on games and quotes are both
partitioned by ``game_id``, so the join between them needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import kickoff_timestamp, points_total
from linecast.operators.dedup import first_arrival
from linecast.operators.flatten import (
    flat_advanced_stats, flat_fpi_ratings, flat_returning_production, flat_sp_ratings,
)
from linecast.operators.quotes import closing_line, explode_quotes
from linecast.operators.roles import attach_both_sides
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table

TOTALS_COLUMNS = (
    "game_id", "season", "week", "start_date", "neutral_site", "conference_game",
    "home_team", "away_team", "home_points", "away_points", "actual_total", "venue_id",
    "closing_total", "closing_spread", "provider", "actual_total_minus_total", "push",
    "over_result",
)


def regular_first_arrival(games: DataFrame) -> DataFrame:
    """Regular-season game rows, the first delivery per ``game_id``."""
    regular = games.where((F.col("season_type") == "regular") & F.col("game_id").isNotNull())
    return first_arrival(regular, ["game_id"])


def games_with_closing_line(games: DataFrame, game_lines: DataFrame | None = None,
                            quotes: DataFrame | None = None) -> DataFrame:
    """First-arriving regular-season games that have a closing line.

    Quotes come either from the raw ``game_lines`` deliveries or from an
    already flattened quote table (the output of ``explode_quotes``).
    """
    if quotes is None:
        quotes = explode_quotes(game_lines)
    return regular_first_arrival(games).join(closing_line(quotes), "game_id", "inner")


def totals_dataset(games: DataFrame, game_lines: DataFrame | None = None,
                   quotes: DataFrame | None = None) -> DataFrame:
    """Regular-season games with their closing line and over/under outcome."""
    joined = games_with_closing_line(games, game_lines, quotes)
    total = points_total("home_points", "away_points")
    margin = total.cast("double") - F.col("closing_total")
    return joined.select(
        "game_id", "season", "week", "start_date", "neutral_site", "conference_game",
        "home_team", "away_team", "home_points", "away_points",
        total.alias("actual_total"), "venue_id", "closing_total", "closing_spread", "provider",
        margin.alias("actual_total_minus_total"),
        (margin == 0).alias("push"),
        F.when(margin > 0, 1).when(margin < 0, 0).cast("int").alias("over_result"),
    )


def labelled_games(games: DataFrame, game_lines: DataFrame) -> DataFrame:
    """Played regular-season games with a line, pushes removed, labelled ``went_over``."""
    return label(games_with_closing_line(games, game_lines))


def label(lined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`labelled_games` from games with their closing line; ``keep`` names further columns to carry along."""
    played = lined.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    total = F.col("home_points") + F.col("away_points")
    return played.where(total.cast("double") != F.col("closing_total")).select(
        "game_id", "season",
        kickoff_timestamp("start_date").alias("date"),
        "home_team", "away_team", "home_points", "away_points",
        F.col("closing_total").alias("ou_line"),
        F.col("closing_spread").alias("spread"),
        total.alias("total_points"),
        (total.cast("double") > F.col("closing_total")).cast("int").alias("went_over"),
        *keep,
    )


# Optional column groups of the training dataset: (flat column, suffix) pairs.
EFFICIENCY_GROUP = (
    ("off_ppa", "ppa_offense"), ("off_success_rate", "success_rate"),
    ("off_explosiveness", "explosiveness"), ("def_ppa", "ppa_defense"),
    ("def_success_rate", "def_success_rate"), ("def_explosiveness", "def_explosiveness"),
)
SP_GROUP = (
    ("rating", "sp_rating"), ("ranking", "sp_ranking"), ("sos", "sp_sos"),
    ("sp_offense", "sp_offense"), ("sp_offense_ranking", "sp_offense_ranking"),
    ("sp_defense", "sp_defense"), ("sp_defense_ranking", "sp_defense_ranking"),
    ("sp_special_teams", "sp_special_teams"),
    ("sp_special_teams_ranking", "sp_special_teams_ranking"),
)
FPI_GROUP = (
    ("fpi", "fpi"), ("resume_rank", "fpi_resume_rank"),
    ("strength_of_record_rank", "fpi_sor_rank"), ("avg_wp_rank", "fpi_avg_wp_rank"),
    ("offense_efficiency", "fpi_offense"), ("defense_efficiency", "fpi_defense"),
    ("special_teams_efficiency", "fpi_special_teams"),
)
RETURNING_GROUP = (
    ("total_ppa_pct", "returning_ppa_pct"), ("passing_ppa_pct", "returning_passing_ppa_pct"),
    ("receiving_ppa_pct", "returning_receiving_ppa_pct"),
    ("rushing_ppa_pct", "returning_rushing_ppa_pct"), ("usage_pct", "returning_usage_pct"),
    ("passing_usage_pct", "returning_passing_usage_pct"),
    ("receiving_usage_pct", "returning_receiving_usage_pct"),
    ("rushing_usage_pct", "returning_rushing_usage_pct"),
)

TRAINING_BASE_COLUMNS = (
    "game_id", "home_team", "away_team", "home_points", "away_points", "ou_line", "date",
    "spread", "season", "week", "neutral_site", "conference_game",
)


def group_columns(group: tuple[tuple[str, str], ...]) -> list[str]:
    """The training-dataset columns of one optional group: all home, then all away."""
    return [f"{side}_{suffix}" for side in ("home", "away") for _, suffix in group]


def _attach_efficiency(games: DataFrame, advanced_stats: DataFrame) -> DataFrame:
    """Both sides' efficiency by one join on ``game_id``, by which the games already lie together."""
    values = F.struct(*[F.col(src).alias(dst) for src, dst in EFFICIENCY_GROUP])
    per_game = advanced_stats.where(F.col("team").isNotNull()).groupBy("game_id").agg(
        F.map_from_entries(F.collect_list(F.struct("team", values))).alias("_by_team"))
    found = games.join(per_game, "game_id", "left").select(
        *games.columns, *[F.try_element_at("_by_team", F.col(f"{side}_team")).alias(f"_{side}") for side in ("home", "away")])
    return found.select(*games.columns, *[
        F.col(f"_{side}.{dst}").alias(f"{side}_{dst}") for side in ("home", "away") for _, dst in EFFICIENCY_GROUP])


def _per_season_and_team(ratings: list[tuple[DataFrame, tuple[tuple[str, str], ...]]]) -> DataFrame:
    """The values of several tables in one row per season and team; each table is unique on these."""
    parts = [table.select("season", "team", *[F.col(src).alias(dst) for src, dst in group]) for table, group in ratings]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.join(part, ["season", "team"], "full")
    return rows


def training_dataset(games: DataFrame, game_lines: DataFrame | None = None,
                     advanced_stats: DataFrame | None = None,
                     sp_ratings: DataFrame | None = None,
                     fpi_ratings: DataFrame | None = None,
                     returning_production: DataFrame | None = None,
                     quotes: DataFrame | None = None) -> DataFrame:
    """Played regular-season games with line, efficiency and same-season ratings.

    The optional inputs are the flat tables (``flat_advanced_stats`` and so
    on); each one left out also leaves out its columns. Every game keeps
    exactly one row: each attached table is unique on its join key.
    """
    base = games_with_closing_line(games, game_lines, quotes)
    columns = list(TRAINING_BASE_COLUMNS)
    if advanced_stats is not None:
        base = _attach_efficiency(base, advanced_stats)
        columns += group_columns(EFFICIENCY_GROUP)
    ratings = [(table, group) for table, group in ((sp_ratings, SP_GROUP), (fpi_ratings, FPI_GROUP),
                                                   (returning_production, RETURNING_GROUP)) if table is not None]
    if ratings:
        # One join per side for all ratings, so that the growing game rows move twice only.
        names = [(dst, dst) for _, group in ratings for _, dst in group]
        base = attach_both_sides(base, _per_season_and_team(ratings), ["season"], names)
        columns += [c for _, group in ratings for c in group_columns(group)]
    played = base.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    renamed = played.select(
        "*",
        F.col("closing_total").alias("ou_line"),
        kickoff_timestamp("start_date").alias("date"),
        F.col("closing_spread").alias("spread"),
    ).drop("closing_total", "start_date", "closing_spread")
    return renamed.select(*columns)


def training_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The flat tables that feed :func:`training_dataset`, read from ``root``."""
    return {
        "advanced_stats": flat_advanced_stats(read_table(spark, root, "team_game_stats")),
        "sp_ratings": flat_sp_ratings(read_table(spark, root, "sp_ratings")),
        "fpi_ratings": flat_fpi_ratings(read_table(spark, root, "fpi_ratings")),
        "returning_production": flat_returning_production(read_table(spark, root, "returning_production")),
    }


def totals_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season games with their closing line and over/under outcome, written to a fresh folder and read back."""
    totals = totals_dataset(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))
    path = fresh_output_dir(spark, "totals-dataset")
    totals.write.mode("overwrite").parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def closing_line_query(spark: SparkSession, root: str) -> DataFrame:
    """The preferred provider's quote per parsed game id."""
    return closing_line(explode_quotes(read_table(spark, root, "game_lines")))


def labelled_games_query(spark: SparkSession, root: str) -> DataFrame:
    """Played regular-season games with a line and no push, labelled ``went_over``."""
    return labelled_games(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))


def training_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    """Played games with line, both sides' efficiency and same-season ratings."""
    return training_dataset(read_table(spark, root, "games"), read_table(spark, root, "game_lines"),
                            **training_inputs(spark, root))


def first_arrival_games(games: DataFrame) -> DataFrame:
    """One row per non-null ``game_id``: its first delivery, with ``deliveries`` counted.

    One aggregation does both, so each map task sends one row per game.
    """
    return games.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.min_by(F.struct(*games.columns), "arrival_seq").alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("first.*", "deliveries")


def first_arrival_games_query(spark: SparkSession, root: str) -> DataFrame:
    """The first delivery of every game id, with its delivery count."""
    return first_arrival_games(read_table(spark, root, "games"))
