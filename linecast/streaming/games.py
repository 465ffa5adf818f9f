"""Streaming ingest of game deliveries: the first delivery of each game, written by season.

A streaming aggregation keyed by ``game_id`` keeps each game's first delivery
(lowest ``arrival_seq``) in Spark's state store. Files may come in any order: a
delivery that turns out to be earlier than the one known replaces it. The state also
remembers the micro-batch that brought it, so a batch knows which of the games it
touched have a new first delivery, and never reads earlier output.

The output is a log, partitioned by season and micro-batch, of these new first
deliveries. Where a game has several rows, the one that arrived first counts
(:func:`read_ingested`). Offsets and state live under the checkpoint location, and a
replayed batch rewrites exactly its own partitions, so no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linecast.functions.columns import points_total

STREAM_GAME_COLUMNS = ("game_id", "season", "week", "season_type", "start_date", "home_team",
                       "away_team", "home_points", "away_points", "actual_total", "arrival_seq")

OUTPUT_SCHEMA = ("game_id long, season int, week int, season_type string, start_date string, "
                 "home_team string, away_team string, home_points int, away_points int, "
                 "actual_total int, arrival_seq long")


def first_deliveries(games: DataFrame) -> DataFrame:
    """Per non-null ``game_id``: its first delivery as a struct ``_first``, and ``_touched``, the time of the last batch with the game.

    A micro-batch has one time, also when it is replayed. Of copies of a delivery, the one read first counts.
    """
    values = [c for c in STREAM_GAME_COLUMNS if c not in ("game_id", "actual_total")]
    return (games.where(F.col("game_id").isNotNull()).withColumn("_batch_time", F.current_timestamp())
            .groupBy("game_id")
            .agg(F.min_by(F.struct(*values, "_batch_time"), F.struct("arrival_seq", "_batch_time")).alias("_first"),
                 F.max("_batch_time").alias("_touched")))


def game_rows(firsts: DataFrame) -> DataFrame:
    """Output rows (with ``actual_total``) from :func:`first_deliveries` rows."""
    row = firsts.select("game_id", "_first.*")
    return row.select(
        *[c for c in STREAM_GAME_COLUMNS if c != "actual_total"],
        points_total("home_points", "away_points").alias("actual_total"),
    ).select(*STREAM_GAME_COLUMNS)


def write_new_games(touched: DataFrame, batch_id: int, output_path: str) -> None:
    """Write the touched games whose first delivery came with this batch."""
    changed = touched.where(F.col("_first._batch_time") == F.col("_touched"))
    (game_rows(changed).withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season", "batch").parquet(output_path))


def create_output_table(spark: SparkSession, output_path: str) -> None:
    """Make sure the output table exists (empty on a first run)."""
    empty = spark.createDataFrame([], StructType.fromDDL(OUTPUT_SCHEMA + ", batch long"))
    empty.write.mode("append").partitionBy("season", "batch").parquet(output_path)


def _log(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(OUTPUT_SCHEMA + ", batch long")).parquet(output_path)


def ingest_games_stream(spark: SparkSession, source_path: str, schema: StructType,
                        output_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Run the ingest until every file under ``source_path`` is processed, then stop."""
    create_output_table(spark, output_path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (first_deliveries(reader.parquet(source_path))
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(lambda touched, batch_id: write_new_games(touched, batch_id, output_path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    """The games written so far by the streaming ingest, in the output column order."""
    values = [c for c in STREAM_GAME_COLUMNS if c != "game_id"]
    first = _log(spark, output_path).groupBy("game_id").agg(F.min_by(F.struct(*values), F.col("arrival_seq")).alias("_first"))
    return first.select("game_id", "_first.*")
