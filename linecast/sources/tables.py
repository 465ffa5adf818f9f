"""Readers for the landed feed tables.

Each feed lands as one Parquet dataset per table under a common folder. Reads
declare nothing beyond the stored schema; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "games",
    "game_lines",
    "team_game_stats",
    "sp_ratings",
    "fpi_ratings",
    "returning_production",
    "feed_bodies",
    "model_scores",
)


# Feeds that some seasons or subscriptions lack, with the columns that their jobs read.
OPTIONAL_FEEDS = {
    "fpi_ratings": "year int, team string, conference string, fpi double, "
                   "resume_ranks struct<rank: int, strength_of_record_rank: int, avg_wp_rank: int>, "
                   "efficiencies struct<offense: double, defense: double, special_teams: double>, arrival_seq long",
    "returning_production": "season int, team string, conference string, percent_ppa double, percent_passing_ppa double, "
                            "percent_receiving_ppa double, percent_rushing_ppa double, usage double, passing_usage double, "
                            "receiving_usage double, rushing_usage double, arrival_seq long",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, e.g. ``read_table(spark, root, "games")``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """As ``read_table``, but an optional feed that never landed is an empty table."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND" or name not in OPTIONAL_FEEDS:
            raise
    return spark.createDataFrame([], OPTIONAL_FEEDS[name])
