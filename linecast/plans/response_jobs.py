"""Datasets straight from landed response files.

Each feed's files are parsed once into records. From these come the feed's flat table, written by season, and the totals and
training datasets. Every season stands alone: an id or a team's rating in another season's files never counts, so a season that is
built again gives the same rows whatever else has landed. A feed that never landed gives an empty table with its columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.plans.datasets import totals_dataset, training_dataset
from linecast.session import checkpoint_dir
from linecast.sources import payloads
from linecast.sources.responses import list_responses, read_responses
from linecast.sources.sinks import write_by_season

PARSERS = {
    "games": payloads.parse_game_records,
    "lines": payloads.parse_line_records,
    "advanced": payloads.parse_advanced_records,
    "sp": payloads.parse_sp_records,
    "fpi": payloads.parse_fpi_records,
    "returning": payloads.parse_returning_records,
}
# The season of the folder that a record's file lies in; records carry a season of their own.
LANDED = "landed_season"


def _replace_seasons(table: DataFrame, path: str, seasons: list[int]) -> DataFrame:
    """Make ``seasons`` under ``path`` hold exactly the rows of ``table``, by ``LANDED``, and read those back."""
    spark = table.sparkSession
    stored = table.select(*[F.col(c).alias("record_season" if c == "season" else c) for c in table.columns]).withColumnRenamed(LANDED, "season")
    filled = [r.season for r in stored.select("season").distinct().collect()]
    write_by_season(stored, path)
    landed = spark.read.schema(stored.schema).parquet(path)
    emptied = landed.where(F.col("season").isin(seasons) & ~F.col("season").isin(filled)).select("season").distinct().collect()
    # A file without rows replaces a season's old ones, and keeps the columns of an absent feed readable.
    for season in [r.season for r in emptied] + ([] if filled else ["__HIVE_DEFAULT_PARTITION__"]):
        spark.createDataFrame([], stored.drop("season").schema).write.mode("overwrite").parquet(f"{path}/season={season}")
    back = spark.read.schema(stored.schema).parquet(path).where(F.col("season").isin(filled))
    return back.select(*[F.col({"season": "record_season", LANDED: "season"}.get(c, c)).alias(c) for c in table.columns])


def _alone(table: DataFrame, *keys: str) -> DataFrame:
    """Join keys that only match within the same landed season; NULL stays NULL."""
    return table.withColumns({k: F.when(F.col(k).isNotNull(), F.struct(LANDED, F.col(k).alias("key"))) for k in keys})


def datasets_by_season(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The totals and training datasets, each season from its own flat tables; both keep ``LANDED``.

    ``tables`` are the parsed records by feed, with ``LANDED``.
    """
    arrival = F.struct("body_id", "pos").alias("arrival_seq")
    games = _alone(tables["games"].select("*", arrival), "game_id", "season")
    quotes = _alone(tables["lines"].select("*", arrival), "game_id").drop(LANDED)
    # Ratings belong to the year that they name, whatever file they came in.
    ratings = {feed: _alone(tables[feed].withColumn("season", F.col("year")), "season").drop(LANDED) for feed in ("sp", "fpi")}
    stats = _alone(tables["advanced"], "game_id").drop(LANDED)
    returning = _alone(tables["returning"], "season").drop(LANDED)
    both = (totals_dataset(games, quotes=quotes),
            training_dataset(games, quotes=quotes, advanced_stats=stats, sp_ratings=ratings["sp"],
                             fpi_ratings=ratings["fpi"], returning_production=returning))
    return tuple(d.withColumns({LANDED: F.col(f"game_id.{LANDED}"), "game_id": F.col("game_id.key"), "season": F.col("season.key")})
                 for d in both)


def build_datasets_from_responses(spark: SparkSession, responses: str, out_dir: str,
                                  first: int | None = None, last: int | None = None) -> DataFrame:
    """Build and write all flat tables and both datasets from the files under ``responses``; returns what was written.

    Takes the files of seasons ``first`` to ``last``, by default all. Tables go to ``out_dir/<feed>`` and
    ``out_dir/<dataset>`` by season; seasons that are built again are replaced. Returns ``season, output, files, empty_files``
    (those without a record) ``, rows`` for every output and every season with files of any feed.
    """
    checkpoint_dir(spark)
    out_dir = out_dir.rstrip("/")
    listed = {feed: list_responses(spark, responses, feed, first, last) for feed in PARSERS}
    seasons = [r.season for r in reduce(DataFrame.unionByName, listed.values()).select("season").distinct().collect()]
    tables, counts = {}, []
    for feed, parse in PARSERS.items():
        records = payloads.split_records(read_responses(spark, responses, feed, first, last)).withColumn(LANDED, F.col("season")).checkpoint()
        tables[feed] = _replace_seasons(parse(records, within=LANDED), f"{out_dir}/{feed}", seasons)
        filled = records.groupBy("season").agg(F.countDistinct("body_id").alias("filled"))
        rows = tables[feed].groupBy(F.col(LANDED).alias("season")).agg(F.count(F.lit(1)).alias("rows"))
        counts.append(listed[feed].join(filled, "season", "left").join(rows, "season", "left").select(
            "season", F.lit(feed).alias("output"), "files",
            (F.col("files") - F.coalesce("filled", F.lit(0))).alias("empty_files"), F.coalesce("rows", F.lit(0)).alias("rows")))
    for name, dataset in zip(("totals_dataset", "training_dataset"), datasets_by_season(tables)):
        written = _replace_seasons(dataset, f"{out_dir}/{name}", seasons)
        none = F.lit(None).cast("long")
        counts.append(written.groupBy(F.col(LANDED).alias("season")).agg(F.count(F.lit(1)).alias("rows")).select(
            "season", F.lit(name).alias("output"), none.alias("files"), none.alias("empty_files"), "rows"))
    found = reduce(DataFrame.unionByName, counts).checkpoint()
    outputs = spark.createDataFrame([(o, o in PARSERS) for o in (*PARSERS, "totals_dataset", "training_dataset")], "output string, is_feed boolean")
    every = found.select("season").distinct().crossJoin(F.broadcast(outputs))
    zero = F.when(F.col("is_feed"), F.lit(0).cast("long"))
    return every.join(found, ["season", "output"], "left").select(
        "season", "output", F.coalesce("files", zero).alias("files"), F.coalesce("empty_files", zero).alias("empty_files"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))
