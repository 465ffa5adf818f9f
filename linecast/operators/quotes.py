"""Bookmaker quotes: one row per quote, and the closing line of each game.

Quotes carry no time, so the "closing" line is the quote of the most preferred
provider. Ties (several quotes from one provider, or only unlisted providers)
go to the earliest delivery, then the earliest position in its array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecast.functions.columns import nan_to_null, whole_number
from linecast.operators.dedup import keep_first

# Bookmakers in order of preference for the closing line; names match exactly.
PROVIDER_PREFERENCE = (
    "William Hill (New Jersey)",
    "DraftKings",
    "ESPN Bet",
    "Bovada",
    "Caesars Sportsbook (Colorado)",
)


def has_total(quote: Column) -> Column:
    """A quote counts only when its total is neither NULL nor NaN."""
    total = quote["over_under"]
    return total.isNotNull() & ~F.isnan(total)


def explode_quotes(game_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per quote that carries a total.

    ``game_id`` is the delivery's id text read as a whole number (NULL when it
    is not one); ``game_id_text`` keeps the raw text and ``qpos`` the 0-based
    position in the delivery's array. A NULL or empty array gives no rows.
    ``keep`` names further columns of the delivery to carry along.
    """
    rows = game_lines.select(
        "game_id", "season", "arrival_seq", *keep,
        F.posexplode("lines").alias("qpos", "q"),
    ).where(has_total(F.col("q")))
    return rows.select(
        whole_number("game_id").alias("game_id"),
        F.col("game_id").alias("game_id_text"),
        "season",
        F.col("q.provider").alias("provider"),
        nan_to_null(F.col("q.spread")).alias("spread"),
        F.col("q.over_under").alias("over_under"),
        "arrival_seq",
        F.col("qpos").cast("int").alias("qpos"),
        *keep,
    )


def provider_rank(provider: Column | str, preference: Sequence[str] = PROVIDER_PREFERENCE) -> Column:
    """1-based rank in ``preference``; unlisted and NULL providers rank after all of them."""
    prov = F.col(provider) if isinstance(provider, str) else provider
    prefs = F.array(*[F.lit(p) for p in preference])
    pos = F.array_position(prefs, prov)
    return F.when(prov.isNotNull() & (pos > 0), pos).otherwise(F.lit(len(preference) + 1))


def closing_line(quotes: DataFrame, preference: Sequence[str] = PROVIDER_PREFERENCE, keep: Sequence[str] = ()) -> DataFrame:
    """One quote per parsed game id: ``game_id, closing_total, closing_spread, provider``.

    ``quotes`` is the output of :func:`explode_quotes`. The chosen quote's
    spread is kept even when NULL; no other quote fills it in. ``keep`` names further columns of the chosen quote.
    """
    ranked = quotes.where(F.col("game_id").isNotNull()).withColumn(
        "provider_rank", provider_rank("provider", preference))
    best = keep_first(ranked, ["game_id"], ["provider_rank", "arrival_seq", "qpos"])
    return best.select(
        "game_id",
        F.col("over_under").alias("closing_total"),
        F.col("spread").alias("closing_spread"),
        "provider",
        *keep,
    )


def total_range(quotes: DataFrame) -> DataFrame:
    """``game_id, lowest_total, highest_total`` over all quotes of a game, whoever offers them."""
    return quotes.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.min("over_under").alias("lowest_total"), F.max("over_under").alias("highest_total"))
