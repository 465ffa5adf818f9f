"""Small stored summaries of each season's quotes, from which any range of seasons is answered.

A summary holds the exact number of quotes, a HyperLogLog sketch of the games and a KLL sketch of the totals. Sketches of several seasons
merge into the sketch of all their quotes, so a question about a range reads a few kilobytes a season instead of the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: distinct counts are off by less than 1 percent in two of three cases.
GAME_REGISTERS = 14
# Ranks of quantiles are off by about 0.3 percent.
TOTAL_POINTS = 1_000
QUANTILES = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def summarise_seasons(quotes: DataFrame) -> DataFrame:
    """``season, quotes, games, totals``: one summary per season of the quotes from ``explode_quotes``."""
    return quotes.groupBy("season").agg(
        F.count(F.lit(1)).alias("quotes"), F.hll_sketch_agg("game_id", GAME_REGISTERS).alias("games"),
        F.kll_sketch_agg_double("over_under", TOTAL_POINTS).alias("totals"))


def answer_ranges(summaries: DataFrame) -> DataFrame:
    """``first_season, last_season, quotes, games, p10, median, p90`` for every pair of seasons in order, both included."""
    seasons = summaries.select("season")
    ranges = seasons.select(F.col("season").alias("first_season")).join(
        F.broadcast(seasons.select(F.col("season").alias("last_season"))), F.col("first_season") <= F.col("last_season"))
    inside = F.col("season").between(F.col("first_season"), F.col("last_season"))
    merged = summaries.join(F.broadcast(ranges), inside).groupBy("first_season", "last_season").agg(
        F.sum("quotes").alias("quotes"), F.hll_sketch_estimate(F.hll_union_agg("games")).alias("games"),
        F.kll_merge_agg_double("totals", TOTAL_POINTS).alias("totals"))
    return merged.select("first_season", "last_season", "quotes", "games", *[
        F.kll_sketch_get_quantile_double("totals", F.lit(share)).alias(name) for name, share in QUANTILES.items()])
