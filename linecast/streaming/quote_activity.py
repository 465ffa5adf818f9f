"""How busy each bookmaker's quotes are hour by hour, and in which bursts a game's quotes come, from the stream of deliveries.

Both are event-time windows over the time of receipt. A window is published once, when the watermark has passed its end, and its
state is dropped then; windows that the last delivery doesn't close stay unpublished until more comes. Quotes that come later
than ``DISORDER`` allows never change a published hour: :func:`late_quotes` counts them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linecast.operators.quotes import explode_quotes
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table
from linecast.streaming.source import stream_source

DISORDER = "1 hour"
# Quotes of a game belong to one burst while no pause between them is longer.
BURST_GAP = "1 day"

HOURS = "hour timestamp, provider string, quotes long, avg_total double"
BURSTS = "game_id long, first_quote timestamp, last_quote timestamp, quotes long, lowest_total double, highest_total double"


def hourly_activity(quotes: DataFrame) -> DataFrame:
    """``hour, provider, quotes, avg_total`` of quotes with ``received_at``."""
    return quotes.groupBy(F.window("received_at", "1 hour").alias("w"), "provider").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("over_under").alias("avg_total")).select(
        F.col("w.start").alias("hour"), "provider", "quotes", "avg_total")


def quote_bursts(quotes: DataFrame, gap: str = BURST_GAP) -> DataFrame:
    """Each burst of a game's quotes: when it began and ended, the number of quotes and the range of their totals."""
    return quotes.where("game_id IS NOT NULL").groupBy(F.session_window("received_at", gap).alias("w"), "game_id").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("over_under").alias("lowest_total"), F.max("over_under").alias("highest_total")).select(
        "game_id", F.col("w.start").alias("first_quote"), (F.col("w.end") - F.expr(f"INTERVAL {gap}")).alias("last_quote"),
        "quotes", "lowest_total", "highest_total")


def publish_windows(spark: SparkSession, summary, source: str, schema: StructType, output: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every new file of quote deliveries, append the windows of ``summary`` that have closed to ``output``, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    quotes = explode_quotes(reader.parquet(source), ["received_at"]).withWatermark("received_at", DISORDER)
    query = (summary(quotes).writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def late_quotes(published: DataFrame, game_lines: DataFrame) -> DataFrame:
    """``hour, provider, late_quotes``: quotes that came after their hour was published, where there are any."""
    # One row; later hours may still be open.
    last = published.agg(F.max("hour").alias("last_hour"))
    received = hourly_activity(explode_quotes(game_lines, ["received_at"])).join(F.broadcast(last), F.col("hour") <= F.col("last_hour"))
    both = received.select("hour", "provider", "quotes").unionByName(published.select("hour", "provider", (-F.col("quotes")).alias("quotes")))
    return both.groupBy("hour", "provider").agg(F.sum("quotes").alias("late_quotes")).where("late_quotes > 0")


def _published(spark: SparkSession, root: str, summary, name: str, schema: str) -> DataFrame:
    work = fresh_output_dir(spark, name)
    publish_windows(spark, summary, stream_source(root, "game_lines"), read_table(spark, root, "game_lines").schema,
                    f"{work}/table", f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(f"{work}/table")


def quote_activity_by_hour_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream all quote deliveries and return every closed hour's quotes and mean total per provider."""
    return _published(spark, root, hourly_activity, "quote-hours", HOURS)


def quote_bursts_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream all quote deliveries and return every closed burst of a game's quotes."""
    return _published(spark, root, quote_bursts, "quote-bursts", BURSTS)
