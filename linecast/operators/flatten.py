"""Flatten the landed feed tables into typed flat tables.

Each function keeps the feed's first delivery of a key where the flat table is
keyed, turns numeric text into finite doubles and NaN into NULL, and drops
records whose key is unusable (NULL or 0 id, NULL or empty team).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.functions.columns import finite_double, nan_to_null, points_total, usable_key
from linecast.operators.dedup import first_arrival

GAME_COLUMNS = (
    "game_id", "season", "week", "season_type", "start_date", "neutral_site",
    "conference_game", "home_team", "away_team", "home_points", "away_points",
    "venue", "venue_id",
)


def flat_games(games: DataFrame, season_type: str | None = None) -> DataFrame:
    """Every delivered game row with ``actual_total``; nothing is deduplicated.

    ``season_type`` optionally keeps one type ('regular' or 'postseason').
    """
    rows = games if season_type is None else games.where(F.col("season_type") == season_type)
    return rows.select(
        *GAME_COLUMNS,
        points_total("home_points", "away_points").alias("actual_total"),
        "arrival_seq",
    )


def flat_advanced_stats(team_game_stats: DataFrame) -> DataFrame:
    """Per game and team efficiency as doubles; first delivery per ``(game_id, team)``."""
    usable = team_game_stats.where(usable_key("game_id", "team"))
    # Numbers instead of the feed's nested text go through the shuffle.
    flat = usable.select(
        "game_id", "team",
        finite_double("offense.ppa").alias("off_ppa"),
        finite_double("offense.success_rate").alias("off_success_rate"),
        finite_double("offense.explosiveness").alias("off_explosiveness"),
        finite_double("defense.ppa").alias("def_ppa"),
        finite_double("defense.success_rate").alias("def_success_rate"),
        finite_double("defense.explosiveness").alias("def_explosiveness"),
        "season", "arrival_seq",
    )
    return first_arrival(flat, ["game_id", "team"]).drop("arrival_seq")


def flat_sp_ratings(sp_ratings: DataFrame) -> DataFrame:
    """SP+ ratings per year and team; first delivery per ``(year, team)``."""
    first = first_arrival(sp_ratings.where(usable_key("year", "team")), ["year", "team"])
    return first.select(
        "year", "team", "conference",
        nan_to_null("rating").alias("rating"),
        "ranking",
        nan_to_null("second_order_wins").alias("second_order_wins"),
        nan_to_null("sos").alias("sos"),
        nan_to_null("offense.rating").alias("sp_offense"),
        F.col("offense.ranking").alias("sp_offense_ranking"),
        nan_to_null("defense.rating").alias("sp_defense"),
        F.col("defense.ranking").alias("sp_defense_ranking"),
        nan_to_null("special_teams.rating").alias("sp_special_teams"),
        F.col("special_teams.ranking").alias("sp_special_teams_ranking"),
        F.col("year").alias("season"),
    )


def flat_fpi_ratings(fpi_ratings: DataFrame) -> DataFrame:
    """FPI ratings per year and team; first delivery per ``(year, team)``."""
    first = first_arrival(fpi_ratings.where(usable_key("year", "team")), ["year", "team"])
    return first.select(
        "year", "team", "conference",
        nan_to_null("fpi").alias("fpi"),
        F.col("resume_ranks.rank").alias("resume_rank"),
        F.col("resume_ranks.strength_of_record_rank").alias("strength_of_record_rank"),
        F.col("resume_ranks.avg_wp_rank").alias("avg_wp_rank"),
        nan_to_null("efficiencies.offense").alias("offense_efficiency"),
        nan_to_null("efficiencies.defense").alias("defense_efficiency"),
        nan_to_null("efficiencies.special_teams").alias("special_teams_efficiency"),
        F.col("year").alias("season"),
    )


# Returning-production shares: flat name and feed field, in output order.
RETURNING_FIELDS = (
    ("total_ppa_pct", "percent_ppa"),
    ("passing_ppa_pct", "percent_passing_ppa"),
    ("receiving_ppa_pct", "percent_receiving_ppa"),
    ("rushing_ppa_pct", "percent_rushing_ppa"),
    ("usage_pct", "usage"),
    ("passing_usage_pct", "passing_usage"),
    ("receiving_usage_pct", "receiving_usage"),
    ("rushing_usage_pct", "rushing_usage"),
)


def flat_returning_production(returning_production: DataFrame) -> DataFrame:
    """Returning-production shares per season and team; first delivery per key."""
    usable = returning_production.where(usable_key("season", "team"))
    first = first_arrival(usable, ["season", "team"])
    return first.select(
        "season", "team", "conference",
        *[nan_to_null(src).alias(dst) for dst, src in RETURNING_FIELDS],
    )
