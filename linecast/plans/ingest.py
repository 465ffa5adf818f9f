"""Flat feed tables, each written partitioned by season.

Every ingest job builds its flat table as a lazy plan, writes it with dynamic
partition overwrite and returns the written table read back, so a caller sees
exactly what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecast.operators.flatten import (
    flat_advanced_stats, flat_fpi_ratings, flat_games, flat_returning_production, flat_sp_ratings,
)
from linecast.operators.quotes import explode_quotes
from linecast.session import fresh_output_dir
from linecast.sources.sinks import read_by_season, write_by_season
from linecast.sources.tables import read_feed

# Flat table name -> (landed table, builder).
FLAT_TABLES = {
    "games": ("games", flat_games),
    "lines": ("game_lines", explode_quotes),
    "advanced_stats": ("team_game_stats", flat_advanced_stats),
    "team_sp": ("sp_ratings", flat_sp_ratings),
    "team_fpi": ("fpi_ratings", flat_fpi_ratings),
    "returning_production": ("returning_production", flat_returning_production),
}


def build_flat_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    source, builder = FLAT_TABLES[name]
    return builder(read_feed(spark, root, source))


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    schema = df.schema
    write_by_season(df, path)
    return read_by_season(spark, path, schema)


def ingest_to(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Build flat table ``name`` from ``root``, write it by season to ``path`` and read it back."""
    target = path or fresh_output_dir(spark, f"flat-{name}")
    return write_and_read_back(spark, build_flat_table(spark, root, name), target)


def ingest_games_query(spark: SparkSession, root: str) -> DataFrame:
    """The flat games table with the actual total, every delivered row kept."""
    return ingest_to(spark, root, "games")


def ingest_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per bookmaker quote that carries a total."""
    return ingest_to(spark, root, "lines")


def ingest_advanced_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-game team efficiency as numbers, first delivery per game and team."""
    return ingest_to(spark, root, "advanced_stats")


def ingest_sp_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    """Flat SP+ ratings, first delivery per year and team."""
    return ingest_to(spark, root, "team_sp")


def ingest_fpi_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    """Flat FPI ratings, first delivery per year and team."""
    return ingest_to(spark, root, "team_fpi")


def ingest_returning_production_query(spark: SparkSession, root: str) -> DataFrame:
    """Returning-production shares, first delivery per season and team."""
    return ingest_to(spark, root, "returning_production")
