"""Game results settled as they arrive, against the quotes received in the week before.

Results and quote deliveries are two streams, joined by game and by time of receipt. A result comes out once, when the watermarks of
both streams are a week past it: nothing that could still belong to it is missing then, and nothing received later can change it.
Results without a quote in time come out too. State older than the week is dropped.

Both streams must come in order of receipt, give or take ``DISORDER``, if they are cut into several batches; how they are cut
doesn't matter. The results of a season's last week wait for later deliveries. :func:`mark_pause` says that none will come for a while,
and the next run settles what was waiting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linecast.functions.columns import whole_number
from linecast.operators.quotes import has_total, provider_rank
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table
from linecast.streaming.source import stream_source

DAYS_OF_QUOTES = 7
DISORDER = "1 hour"

MARK = "received_at timestamp"
RESULT = "arrival_seq long, game_id long, season int, quotes long, ou_line double, provider string, over_result int"


def played_results(games: DataFrame) -> DataFrame:
    """``arrival_seq, received_at, game_id, season, total`` of regular-season deliveries with both scores."""
    played = (F.col("season_type") == "regular") & F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
    return games.where(played).select("arrival_seq", "received_at", "game_id", "season",
                                      (F.col("home_points") + F.col("away_points")).alias("total"))


def delivered_quotes(game_lines: DataFrame) -> DataFrame:
    """``game_id, received_at, n, best``: a delivery's number of quotes with a total, and its preferred one."""
    offers = F.transform("lines", lambda q, i: F.struct(
        provider_rank(q["provider"]).cast("int").alias("provider_rank"), F.col("arrival_seq"), i.alias("qpos"),
        F.when(has_total(q), q["over_under"]).alias("over_under"), q["provider"].alias("provider")))
    kept = game_lines.select(whole_number("game_id").alias("game_id"), "received_at",
                             F.filter(offers, lambda o: o["over_under"].isNotNull()).alias("offers"))
    return kept.select("game_id", "received_at", F.size("offers").cast("long").alias("n"), F.array_min("offers").alias("best"))


def settle(results: DataFrame, quotes: DataFrame, days: int = DAYS_OF_QUOTES) -> DataFrame:
    """One row per result with its number of quotes, its line and whether the total went over; works on tables and on streams.

    A quote counts if it was received at most ``days`` days before the result and not after it.
    """
    r, q = results.alias("r"), quotes.where("n > 0").alias("q")
    in_time = F.expr(f"r.game_id = q.game_id AND q.received_at <= r.received_at AND q.received_at >= r.received_at - INTERVAL {days} DAYS")
    settled = r.join(q, in_time, "left").groupBy("r.received_at", "r.arrival_seq", "r.game_id", "r.season", "r.total").agg(
        F.coalesce(F.sum("q.n"), F.lit(0)).alias("quotes"), F.min("q.best").alias("best"))
    line = F.col("best.over_under")
    return settled.select("arrival_seq", "game_id", "season", "quotes", line.alias("ou_line"), F.col("best.provider").alias("provider"),
                          F.when(F.col("total") != line, (F.col("total") > line).cast("int")).alias("over_result"))


def mark_pause(spark: SparkSession, marks: str, last: dt.datetime) -> None:
    """Note under ``marks`` that neither stream delivers anything in the ``DAYS_OF_QUOTES + 1`` days after ``last``.

    Call it after a run that has read everything received up to ``last``. Rows received within the pause would be lost.
    """
    over = F.lit(last) + F.expr(f"INTERVAL {DAYS_OF_QUOTES + 1} DAYS")
    spark.range(1).select(over.alias("received_at")).write.mode("append").parquet(marks)


def settle_results(spark: SparkSession, games: str, games_schema: StructType, lines: str, lines_schema: StructType, marks: str,
                   output: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process all new files of both streams and all new marks, append the results that are settled to ``output``, then stop."""
    spark.createDataFrame([], MARK).write.mode("append").parquet(marks)

    def clocked(path: str, schema: StructType) -> DataFrame:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.schema(schema).parquet(path).unionByName(spark.readStream.schema(MARK).parquet(marks), allowMissingColumns=True)
        # Whole copies go here. Filters stay behind this step, so that every delivery and mark tells the time.
        return rows.withWatermark("received_at", DISORDER).dropDuplicates(["arrival_seq", "received_at"]).where("arrival_seq IS NOT NULL")

    settled = settle(played_results(clocked(games, games_schema)), delivered_quotes(clocked(lines, lines_schema)))
    query = (settled.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def settle_results_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream all results and quotes, settle every result once and return them."""
    work = fresh_output_dir(spark, "settled-results")
    tables = [read_table(spark, root, name) for name in ("games", "game_lines")]
    streams = [stream_source(root, "games"), tables[0].schema, stream_source(root, "game_lines"), tables[1].schema]
    places = [f"{work}/{name}" for name in ("marks", "table", "checkpoint")]
    settle_results(spark, *streams, *places)
    last = tables[0].select("received_at").union(tables[1].select("received_at")).agg(F.max("received_at")).first()[0]
    if last is not None:
        mark_pause(spark, places[0], last)
        settle_results(spark, *streams, *places)
    return spark.read.schema(RESULT).parquet(places[1])
