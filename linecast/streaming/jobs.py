"""Streaming jobs over a folder of landed tables, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table
from linecast.streaming import games as game_stream
from linecast.streaming import totals as totals_stream
from linecast.streaming.source import stream_source

# Files that one micro-batch reads at most, which bounds its work.
FILES_PER_BATCH = 256


def streaming_ingest_games_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream the games feed into a season-partitioned first-delivery table; returns it."""
    work = fresh_output_dir(spark, "stream-games")
    schema = read_table(spark, root, "games").schema
    game_stream.ingest_games_stream(spark, stream_source(root, "games"), schema,
                                    f"{work}/table", f"{work}/checkpoint", FILES_PER_BATCH)
    return game_stream.read_ingested(spark, f"{work}/table")


def streaming_totals_dataset_query(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the totals dataset from streamed games and quotes; returns the final table."""
    work = fresh_output_dir(spark, "stream-totals")
    totals_stream.maintain_totals(
        spark, stream_source(root, "games"), read_table(spark, root, "games").schema,
        stream_source(root, "game_lines"), read_table(spark, root, "game_lines").schema,
        f"{work}/table", f"{work}/checkpoint", FILES_PER_BATCH)
    return totals_stream.read_totals(spark, f"{work}/table")
