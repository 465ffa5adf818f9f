"""Batch entry points that read the landed tables and write outputs.

* ``season_range``: restrict a feed to an inclusive season range (partition
  pruning applies when the table is partitioned by season).
* ``write_raw_tables_by_season``: the six flat feed tables, each written
  partitioned by season; only the seasons in the run are replaced.
* ``build_datasets_for_seasons``: raw tables for a range, then the totals and
  training datasets built from those raw tables and written as CSV.
* ``export_totals_csv`` / ``load_training_csv``: CSV round trips, with types
  restored by column name because the column set varies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from linecast.functions.columns import kickoff_timestamp
from linecast.plans import datasets
from linecast.plans.ingest import FLAT_TABLES, build_flat_table
from linecast.session import fresh_output_dir
from linecast.sources.sinks import csv_reader, read_by_season, read_csv_text, replace_seasons, write_csv
from linecast.sources.tables import read_table

DEFAULT_FIRST_SEASON = 2022
DEFAULT_LAST_SEASON = 2025


def season_range(df: DataFrame, first: int, last: int, week: int | None = None,
                 season_type: str | None = None) -> DataFrame:
    """Rows whose season lies in ``[first, last]``, optionally one week and one season type."""
    cond = F.col("season").between(first, last)
    if week is not None:
        cond = cond & (F.col("week") == week)
    if season_type is not None:
        cond = cond & (F.col("season_type") == season_type)
    return df.where(cond)


def scan_season_range_query(spark: SparkSession, root: str) -> DataFrame:
    """Game rows of seasons 2022 to 2025, all columns, repeats kept."""
    return season_range(read_table(spark, root, "games"), DEFAULT_FIRST_SEASON, DEFAULT_LAST_SEASON)


def write_raw_tables_by_season(spark: SparkSession, root: str, first: int, last: int,
                               out_dir: str) -> DataFrame:
    """Write the six flat tables for ``[first, last]`` under ``out_dir/<table>``; return the manifest.

    The manifest has one row per table and season written, with the number of
    rows that landed there, counted from the written files. Rows without a season go to
    no partition; their number stands under season NULL.
    """
    manifests = []
    for name in FLAT_TABLES:
        flat = build_flat_table(spark, root, name)
        landed = replace_seasons(flat, f"{out_dir.rstrip('/')}/{name}", first, last).select("season")
        unplaced = flat.where(F.col("season").isNull()).select("season")
        manifests.append(landed.unionByName(unplaced).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table_name"),
                                 F.col("season").cast("int").alias("season"), "rows"))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out


def write_raw_tables_by_season_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the six flat tables for 2022 to 2025 by season into a fresh folder; returns the manifest."""
    out = fresh_output_dir(spark, "raw-by-season")
    return write_raw_tables_by_season(spark, root, DEFAULT_FIRST_SEASON, DEFAULT_LAST_SEASON, out)


def read_raw_table(spark: SparkSession, root: str, out_dir: str, name: str, first: int, last: int) -> DataFrame:
    schema = build_flat_table(spark, root, name).schema
    return read_by_season(spark, f"{out_dir.rstrip('/')}/{name}", schema).where(F.col("season").between(first, last))


def build_datasets_for_seasons(spark: SparkSession, root: str, first: int, last: int,
                               out_dir: str) -> DataFrame:
    """Raw tables for the range, then both datasets from them, written as CSV.

    Every write replaces its target, so a run stopped part-way and started
    again leaves the same outputs. Returns ``output, rows`` per dataset, the
    rows counted from the written files.
    """
    raw_dir = f"{out_dir.rstrip('/')}/raw"
    write_raw_tables_by_season(spark, root, first, last, raw_dir).collect()

    def raw(name: str) -> DataFrame:
        return read_raw_table(spark, root, raw_dir, name, first, last)

    games, quotes = raw("games"), raw("lines")
    totals = datasets.totals_dataset(games, quotes=quotes)
    training = datasets.training_dataset(
        games, quotes=quotes, advanced_stats=raw("advanced_stats"), sp_ratings=raw("team_sp"),
        fpi_ratings=raw("team_fpi"), returning_production=raw("returning_production"))
    counts = []
    for name, df in (("totals_dataset", totals), ("training_dataset", training)):
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        n = csv_reader(spark).csv(path).count()
        counts.append((name, n))
    return spark.createDataFrame(counts, "output string, rows long")


def build_datasets_for_seasons_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables and both datasets for 2022 to 2025, written to a fresh folder; returns row counts."""
    out = fresh_output_dir(spark, "datasets")
    return build_datasets_for_seasons(spark, root, DEFAULT_FIRST_SEASON, DEFAULT_LAST_SEASON, out)


def export_totals_csv(totals: DataFrame, path: str) -> DataFrame:
    """Write ``totals`` as headered CSV at ``path`` (replacing it) and return it read back as text.

    Every value comes back as its CSV text, a NULL as the empty field.
    """
    write_csv(totals, path)
    text = read_csv_text(totals.sparkSession, path, totals.columns)
    return text.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in totals.columns])


def export_totals_csv_query(spark: SparkSession, root: str) -> DataFrame:
    """The totals dataset written as headered CSV to a fresh folder and read back as text."""
    totals = datasets.totals_dataset(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))
    return export_totals_csv(totals, fresh_output_dir(spark, "totals-csv"))


def training_column_types() -> dict[str, object]:
    """Type of every training-dataset column, by name."""
    types: dict[str, object] = {
        "game_id": LongType(), "home_team": StringType(), "away_team": StringType(),
        "home_points": IntegerType(), "away_points": IntegerType(), "ou_line": DoubleType(),
        "spread": DoubleType(), "season": IntegerType(), "week": IntegerType(),
        "neutral_site": BooleanType(), "conference_game": BooleanType(),
    }
    int_suffixes = ("ranking", "rank")
    for group in (datasets.EFFICIENCY_GROUP, datasets.SP_GROUP, datasets.FPI_GROUP,
                  datasets.RETURNING_GROUP):
        for name in datasets.group_columns(group):
            types[name] = IntegerType() if name.endswith(int_suffixes) else DoubleType()
    return types


def load_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a training-dataset CSV, casting each present column by name; ``date`` to a timestamp.

    A missing path raises an error rather than giving an empty table.
    """
    header = csv_reader(spark).csv(path)
    types = training_column_types()
    cols = []
    for c in header.columns:
        if c == "date":
            cols.append(kickoff_timestamp(c).alias(c))
        elif c in types:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.col(c))
    return header.select(*cols)


def load_training_csv_query(spark: SparkSession, root: str) -> DataFrame:
    """The full training dataset written as CSV to a fresh folder and loaded again; returns its base columns."""
    path = fresh_output_dir(spark, "training-csv")
    write_csv(datasets.training_dataset_query(spark, root), path)
    return load_training_csv(spark, path).select(*datasets.TRAINING_BASE_COLUMNS)
