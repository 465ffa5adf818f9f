"""Team form: each labelled game seen from both sides, and rolling last-five form.

History of a team at kick-off ``d`` is its five latest labelled games strictly
before ``d`` (by date, then game id), in either role and across seasons.
Games at the same instant never see each other.

Plan shape, chosen so that no task holds a whole team:

1. ``tails``: per ``(team, date)``, the at most five latest rows of that instant
   (a top-5 window, reduced map-side by ``WindowGroupLimit``).
2. per ``(team, date)``, the previous five instants' tails are gathered with a
   five-row window. Any five earlier instants hold at least five rows, so the
   five latest earlier rows are among them. This window runs over one row per
   team and instant, whose count is bounded by the calendar, not by the number
   of games, so even a team in a fifth of all games stays small.
3. the gathered rows are sorted, the last five kept, and the statistics are
   computed with array higher-order functions, all on the JVM.

Statistics: means of points for, against and total; population standard
deviation of the total; mean of total minus line; share of totals above the
line; means of own offensive PPA, success rate and defensive PPA, where a
missing value already counts as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_LENGTH = 5

FORM_COLUMNS = (
    "n_hist", "avg_pts", "avg_pts_allowed", "avg_total", "std_total", "avg_residual_total",
    "over_rate_last5", "avg_ppa_off", "avg_success_rate", "avg_ppa_def",
)


def team_game_rows(labelled: DataFrame, advanced_stats: DataFrame | None) -> DataFrame:
    """Two rows per labelled game, one per side, with that side's own efficiency.

    ``advanced_stats`` is the flat efficiency table (unique on game and team);
    a missing row or value becomes 0.0. ``None`` gives 0.0 throughout.
    """
    sides = labelled.select(
        "game_id", "season", "date", "ou_line",
        F.col("total_points").alias("total"),
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                     F.lit(True).alias("is_home"), F.col("home_points").alias("points_for"),
                     F.col("away_points").alias("points_against")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                     F.lit(False).alias("is_home"), F.col("away_points").alias("points_for"),
                     F.col("home_points").alias("points_against")),
        )),
    )
    if advanced_stats is not None:
        stats = advanced_stats.select("game_id", "team", "off_ppa",
                                      F.col("off_success_rate").alias("success_rate"), "def_ppa")
        sides = sides.join(stats, ["game_id", "team"], "left")
    else:
        sides = sides.select("*", *[F.lit(None).cast("double").alias(c)
                                    for c in ("off_ppa", "success_rate", "def_ppa")])
    return sides.select(
        "game_id", "team", "opponent", "is_home", "season", "date",
        "points_for", "points_against", "total", "ou_line",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("off_ppa", "success_rate", "def_ppa")],
    )


def _history_item() -> Column:
    return F.struct("date", "game_id", "points_for", "points_against", "total", "ou_line",
                    "off_ppa", "success_rate", "def_ppa")


def _mean(h: Column, n: Column, value) -> Column:
    total = F.aggregate(h, F.lit(0.0), lambda acc, x: acc + value(x).cast("double"))
    return F.when(n > 0, total / n)


def latest_before(rows: DataFrame, item: Column, length: int = HISTORY_LENGTH) -> DataFrame:
    """``team, date, h``: for each instant of a team, the ``item`` of its ``length`` latest earlier rows.

    ``item`` is a struct that begins with ``date`` and ``game_id``.
    """
    tails = _instant_tails(rows, length, item)
    earlier = Window.partitionBy("team").orderBy("date").rowsBetween(-length, -1)
    gathered = tails.select(
        "team", "date", F.array_sort(F.flatten(F.collect_list("tail").over(earlier))).alias("prev"))
    return gathered.select("team", "date", F.slice("prev", F.greatest(F.size("prev") - (length - 1), F.lit(1)), length).alias("h"))


def history_at_instants(rows: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Form statistics per ``(team, date)`` over the ``length`` latest earlier rows."""
    return form_statistics(latest_before(rows, _history_item(), length))


def form_statistics(with_history: DataFrame) -> DataFrame:
    """Form columns from ``team, date, h`` where ``h`` is the array of history items."""
    h, n = F.col("h"), F.size("h")
    mean_total = _mean(h, n, lambda x: x["total"])
    stats = with_history.select(
        "team", "date", n.cast("int").alias("n_hist"),
        _mean(h, n, lambda x: x["points_for"]).alias("avg_pts"),
        _mean(h, n, lambda x: x["points_against"]).alias("avg_pts_allowed"),
        mean_total.alias("avg_total"),
        "h",
    )
    sq_dev = F.aggregate("h", F.lit(0.0),
                         lambda acc, x: acc + F.pow(x["total"].cast("double") - F.col("avg_total"), 2))
    return stats.select(
        "team", "date", "n_hist", "avg_pts", "avg_pts_allowed", "avg_total",
        F.when(F.col("n_hist") > 0, F.sqrt(sq_dev / F.col("n_hist"))).alias("std_total"),
        _mean(h, F.col("n_hist"), lambda x: x["total"] - x["ou_line"]).alias("avg_residual_total"),
        _mean(h, F.col("n_hist"), lambda x: F.when(x["total"] > x["ou_line"], 1.0).otherwise(0.0)
              ).alias("over_rate_last5"),
        _mean(h, F.col("n_hist"), lambda x: x["off_ppa"]).alias("avg_ppa_off"),
        _mean(h, F.col("n_hist"), lambda x: x["success_rate"]).alias("avg_success_rate"),
        _mean(h, F.col("n_hist"), lambda x: x["def_ppa"]).alias("avg_ppa_def"),
    )


def _instant_tails(rows: DataFrame, length: int, item: Column) -> DataFrame:
    """Per ``(team, date)``: the at most ``length`` latest history items of that instant."""
    dated = rows.where(F.col("date").isNotNull() & F.col("team").isNotNull())
    latest = Window.partitionBy("team", "date").orderBy(F.col("game_id").desc())
    return (dated.select("team", "date", "game_id", item.alias("item"))
            .withColumn("_r", F.row_number().over(latest))
            .where(F.col("_r") <= length)
            .groupBy("team", "date")
            .agg(F.collect_list("item").alias("tail")))


def form_before(rows: DataFrame, probes: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Form statistics at arbitrary ``(team, date)`` probes, from rows strictly before them.

    For every instant with history rows, the ``length`` latest rows up to and
    including it are gathered from that instant and the ``length - 1`` before
    it (each instant holds at least one row). A probe then takes the gathered
    history of the latest instant strictly before it: the last non-null value
    over the team's earlier instants, with probes ordered before history rows
    of the same instant. Both windows run over one row per team and instant.
    """
    tails = _instant_tails(rows, length, _history_item())
    upto_w = Window.partitionBy("team").orderBy("date").rowsBetween(-(length - 1), 0)
    upto = tails.select(
        "team", "date", F.array_sort(F.flatten(F.collect_list("tail").over(upto_w))).alias("upto"))
    upto = upto.select(
        "team", "date", F.lit(1).alias("_kind"),
        F.slice("upto", F.greatest(F.size("upto") - (length - 1), F.lit(1)), length).alias("upto"))
    asks = (probes.where(F.col("date").isNotNull() & F.col("team").isNotNull())
            .select("team", "date").distinct()
            .select("team", "date", F.lit(0).alias("_kind"),
                    F.lit(None).cast(upto.schema["upto"].dataType).alias("upto")))
    before = Window.partitionBy("team").orderBy("date", "_kind").rowsBetween(
        Window.unboundedPreceding, -1)
    found = upto.unionByName(asks).select(
        "team", "date", "_kind", F.last("upto", ignorenulls=True).over(before).alias("h"))
    empty = F.array().cast(upto.schema["upto"].dataType)
    return form_statistics(found.where(F.col("_kind") == 0).select(
        "team", "date", F.coalesce(F.col("h"), empty).alias("h")))


def rolling_team_form(rows: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """One row per dated team-game row with its form before kick-off."""
    hist = history_at_instants(rows, length)
    dated = rows.where(F.col("date").isNotNull()).select("game_id", "team", "is_home", "date")
    joined = dated.join(hist, ["team", "date"], "left")
    return joined.select(
        "game_id", "team", "is_home",
        F.coalesce(F.col("n_hist"), F.lit(0)).alias("n_hist"), *FORM_COLUMNS[1:])


def attach_form(games: DataFrame, hist: DataFrame) -> DataFrame:
    """Put both teams' form on the game row as ``home_<stat>`` and ``away_<stat>``."""
    out = games
    for side in ("home", "away"):
        side_hist = hist.select(
            F.col("team").alias(f"{side}_team"), "date",
            *[F.col(c).alias(f"{side}_{c}") for c in FORM_COLUMNS])
        out = out.join(side_hist, [f"{side}_team", "date"], "left")
    return out


def min_history(games_with_form: DataFrame, minimum: int = 2) -> DataFrame:
    """Games whose both teams have at least ``minimum`` history rows."""
    return games_with_form.where(
        (F.coalesce(F.col("home_n_hist"), F.lit(0)) >= minimum)
        & (F.coalesce(F.col("away_n_hist"), F.lit(0)) >= minimum))
