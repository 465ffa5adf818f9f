"""Results of each game day, published once: a week after the day, from the stream of deliveries.

A delivery belongs to the UTC day of its kick-off and is late if it is received seven days after that day or later. Deliveries
in time wait in Spark's state store, by day and a hash of the game so that no day is one task's work. When the watermark, which
follows the time of receipt, passes the day's limit, a timer gives out the day's sums and the state is dropped. Late deliveries go to a
log of their own and never touch a published day.

Both outputs are written exactly once, and a stopped job goes on where it was. Deliveries must come in order of receipt, give or take
``DISORDER``, if the stream is cut into several batches; how it is cut doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from linecast.functions.columns import kickoff_timestamp, utc_day
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table
from linecast.streaming.source import stream_source

GRACE_DAYS = 7
DISORDER = "1 hour"
# State entries that a day is spread over.
PARTS = 16
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DELIVERY = "game_id long, arrival_seq long, total int"
DAY_SUMS = "day date, games long, played long, points long"


def with_game_day(games: DataFrame) -> DataFrame:
    """``day, closes, late, game_id, arrival_seq, received_at, total`` of deliveries with a readable date.

    ``closes`` is the moment from which a delivery for the day is late, and ``total`` is NULL without both scores.
    """
    day = utc_day(kickoff_timestamp("start_date"))
    closes = F.timestamp_seconds((F.unix_date("day") + 1 + GRACE_DAYS) * 86_400)
    return games.withColumn("day", day).where("day is not null").select(
        "day", closes.alias("closes"), (F.col("received_at") >= closes).alias("late"), "game_id", "arrival_seq", "received_at",
        (F.col("home_points") + F.col("away_points")).alias("total"))


class _DayPublisher(StatefulProcessor):
    """Collects a day's deliveries and gives out their sums when the day closes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._deliveries = handle.getListState("deliveries", DELIVERY)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        if not self._deliveries.exists():
            self._handle.registerTimer(int((pd.Timestamp(key[0]) + pd.Timedelta(days=1 + GRACE_DAYS)).timestamp() * 1000))
        for part in rows:
            total = [None if pd.isna(t) else int(t) for t in part["total"]]
            self._deliveries.appendList(list(zip(part["game_id"].tolist(), part["arrival_seq"].tolist(), total)))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        first: dict[int, tuple] = {}
        for game, arrival, total in self._deliveries.get():
            if game not in first or arrival < first[game][0]:
                first[game] = (arrival, total)
        self._deliveries.clear()
        totals = [t for _, t in first.values() if t is not None]
        yield pd.DataFrame({"day": [key[0]], "games": [len(first)], "played": [len(totals)], "points": [sum(totals)]})

    def close(self) -> None:
        pass


def publish_game_days(spark: SparkSession, source: str, schema: StructType, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every file under ``source`` that is new, publish the days that have closed, then stop."""
    def deliveries() -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The watermark comes first: late deliveries don't count for a day, but they tell the time.
        return with_game_day(reader.parquet(source).withWatermark("received_at", DISORDER))

    def write(rows: DataFrame, name: str):
        return (rows.writeStream.format("parquet").option("path", f"{output}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(availableNow=True).start())

    part = F.pmod(F.xxhash64("game_id"), F.lit(PARTS)).cast("int")
    in_time = (deliveries().where("not late").withColumn("part", part).groupBy("day", "part")
               .transformWithStateInPandas(_DayPublisher(), DAY_SUMS, "Append", "EventTime"))
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the only store that keeps timers
    try:
        running = [write(in_time, "days"), write(deliveries().where("late").select("day", "game_id", "arrival_seq", "total"), "late")]
        for query in running:
            query.awaitTermination()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def read_game_days(spark: SparkSession, output: str) -> DataFrame:
    """``day, late, games, played, avg_total``: the published days, and the games that came too late for them."""
    published = spark.read.schema(DAY_SUMS).parquet(f"{output}/days")
    late = spark.read.schema("day date, " + DELIVERY).parquet(f"{output}/late")
    first = late.groupBy("day", "game_id").agg(F.min_by(F.struct("total"), "arrival_seq").alias("first"))
    late_sums = first.select("day", F.lit(1).alias("games"), F.col("first.total").isNotNull().cast("long").alias("played"),
                             F.coalesce("first.total", F.lit(0)).alias("points"))
    both = published.withColumn("late", F.lit(False)).unionByName(late_sums.withColumn("late", F.lit(True)))
    played = F.sum("played")
    return both.groupBy("day", "late").agg(F.sum("games").alias("games"), played.alias("played"),
                                           F.when(played > 0, F.sum("points") / played).alias("avg_total"))


def publish_game_days_query(spark: SparkSession, root: str) -> DataFrame:
    """Stream all game deliveries and return every game day with its results, late ones apart."""
    work = fresh_output_dir(spark, "game-days")
    publish_game_days(spark, stream_source(root, "games"), read_table(spark, root, "games").schema, f"{work}/table", f"{work}/checkpoint")
    return read_game_days(spark, f"{work}/table")
