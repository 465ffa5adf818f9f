"""A continuously maintained totals dataset.

Game deliveries and quote deliveries arrive as two streams. Both are mapped
onto one row shape keyed by ``game_id`` and unioned; a single streaming
aggregation keeps, per game, the first-arriving regular-season game row and
the best quote (provider preference, then delivery order, then array
position). Both are ``min`` aggregates over structs, so the state is one small
row per game, whichever stream brings its rows first.

The query runs in update mode: a micro-batch emits only the games whose state
changed, so its work is bounded by the batch, not by every game seen so far.
Each batch's rows are written to their own folder ``batch=<id>`` (replaced if
the batch is replayed after a failure, so nothing is written twice), and the
result table is read as the latest batch's row per game (:func:`read_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linecast.functions.columns import points_total
from linecast.operators.quotes import explode_quotes, provider_rank

RESULT_COLUMNS = ("game_id", "season", "home_team", "away_team", "actual_total", "closing_total",
                  "closing_spread", "provider", "actual_total_minus_total", "push", "over_result")

_GAME = ("struct<arrival_seq: bigint, season: int, home_team: string, away_team: string, "
         "home_points: int, away_points: int>")
_QUOTE = ("struct<provider_rank: int, arrival_seq: bigint, qpos: int, over_under: double, "
          "spread: double, provider: string>")


def _game_rows(games: DataFrame) -> DataFrame:
    regular = games.where((F.col("season_type") == "regular") & F.col("game_id").isNotNull())
    return regular.select(
        "game_id",
        F.struct("arrival_seq", "season", "home_team", "away_team", "home_points",
                 "away_points").alias("g"),
        F.lit(None).cast(_QUOTE).alias("q"))


def _quote_rows(game_lines: DataFrame) -> DataFrame:
    quotes = explode_quotes(game_lines).where(F.col("game_id").isNotNull())
    return quotes.select(
        "game_id",
        F.lit(None).cast(_GAME).alias("g"),
        F.struct(provider_rank("provider").cast("int").alias("provider_rank"), "arrival_seq",
                 "qpos", "over_under", "spread", "provider").alias("q"))


def totals_state(games: DataFrame, game_lines: DataFrame) -> DataFrame:
    """Per game: the first regular-season game row and the best quote (either may be NULL)."""
    return _game_rows(games).unionByName(_quote_rows(game_lines)).groupBy("game_id").agg(
        F.min("g").alias("g"), F.min("q").alias("q"))


def totals_from_state(state: DataFrame) -> DataFrame:
    """Totals rows for games that have both a game row and a quote."""
    ready = state.where(F.col("g").isNotNull() & F.col("q").isNotNull())
    total = points_total("g.home_points", "g.away_points")
    margin = total.cast("double") - F.col("q.over_under")
    return ready.select(
        "game_id", F.col("g.season").alias("season"), F.col("g.home_team").alias("home_team"),
        F.col("g.away_team").alias("away_team"), total.alias("actual_total"),
        F.col("q.over_under").alias("closing_total"), F.col("q.spread").alias("closing_spread"),
        F.col("q.provider").alias("provider"), margin.alias("actual_total_minus_total"),
        (margin == 0).alias("push"),
        F.when(margin > 0, 1).when(margin < 0, 0).cast("int").alias("over_result"))


def maintain_totals(spark: SparkSession, games_path: str, games_schema: StructType,
                    lines_path: str, lines_schema: StructType, output_path: str,
                    checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Run the streaming totals job until both sources are fully read, then stop."""
    def reader():
        r = spark.readStream
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    games = reader().schema(games_schema).parquet(games_path)
    lines = reader().schema(lines_schema).parquet(lines_path)
    changed = totals_from_state(totals_state(games, lines))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")

    query = (changed.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(write_changes)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_totals(spark: SparkSession, output_path: str, base_path: str | None = None) -> DataFrame:
    """The current totals table: per game, the row of the latest batch that changed it.

    With ``base_path`` (written by :func:`compact_totals`), the newest base
    version stands for every batch up to it and only later batches are read,
    so reads stay bounded however long the stream has run.
    """
    changes = spark.read.parquet(output_path).select(*RESULT_COLUMNS, "batch")
    if base_path is not None:
        base = spark.read.parquet(base_path)
        version = base.agg(F.max("version")).first()[0]
        changes = (base.where(F.col("version") == version)
                   .select(*RESULT_COLUMNS, F.col("version").alias("batch"))
                   .unionByName(changes.where(F.col("batch") > version)))
    latest = changes.groupBy("game_id").agg(
        F.max_by(F.struct(*RESULT_COLUMNS[1:]), F.col("batch")).alias("t"))
    return latest.select("game_id", "t.*").select(*RESULT_COLUMNS)


def compact_totals(spark: SparkSession, output_path: str, base_path: str,
                   with_base: bool = False) -> int:
    """Write the current totals as base version ``<last batch>`` under ``base_path``.

    ``with_base`` says an earlier base exists and should be folded in. The
    change folders stay in place; running it again for the same last batch
    rewrites the same version. Returns the version written.
    """
    last = spark.read.parquet(output_path).agg(F.max("batch")).first()[0]
    current = read_totals(spark, output_path, base_path if with_base else None)
    current.write.mode("overwrite").parquet(f"{base_path.rstrip('/')}/version={last}")
    return int(last)
