"""Market reports over the totals dataset and the raw quote deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import folded_name, has_total_count, kickoff_timestamp, points_total, usable_key, whole_number
from linecast.operators.changes import row_changes
from linecast.operators.quotes import closing_line, explode_quotes
from linecast.operators.schedule import rest_days
from linecast.operators.season_sketches import answer_ranges, summarise_seasons
from linecast.operators.team_strength import adjusted_strength
from linecast.plans.datasets import first_arrival_games, games_with_closing_line, totals_dataset
from linecast.session import fresh_output_dir
from linecast.sources.tables import read_table


def _outcome_counts() -> list:
    decided = F.count_if(F.col("over_result").isNotNull())
    overs = F.count_if(F.col("over_result") == 1)
    return [
        F.count(F.lit(1)).alias("games"),
        overs.alias("overs"),
        F.count_if(F.col("over_result") == 0).alias("unders"),
        F.count_if(F.col("push")).alias("pushes"),
    ], F.when(decided > 0, overs / decided)


def over_rate_by_season_provider(totals: DataFrame) -> DataFrame:
    """Games, overs, unders, pushes, over share and mean margin per season and provider."""
    counts, share = _outcome_counts()
    return totals.groupBy("season", "provider").agg(
        *counts, share.alias("over_share"),
        F.avg("actual_total_minus_total").alias("avg_margin"),
    )


# Profit of a won stake of 1 at odds of 1.909.
WIN_PROFIT = 0.909
MARKET_KINDS = ("season", "provider", "conference_game", "neutral_site")


def market_bias(totals: DataFrame, kinds: tuple[str, ...] = MARKET_KINDS) -> DataFrame:
    """What betting every over or every under would have returned, for every subset of ``kinds`` and each of its groups.

    One pass makes all levels. ``level`` names the columns of the subset, joined by '+', or is 'all'. It tells a group of real
    NULLs from a column that the level leaves out.
    """
    played = totals.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    counts, share = _outcome_counts()
    names = F.concat_ws("+", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in kinds])
    overs, unders = F.col("overs"), F.col("unders")
    decided = F.when(overs + unders > 0, overs + unders)
    return played.cube(*kinds).agg(F.when(names == "", "all").otherwise(names).alias("level"), *counts, share.alias("over_share")).select(
        "level", *kinds, "games", "overs", "unders", "pushes", "over_share",
        (100 * (WIN_PROFIT * overs - unders) / decided).alias("over_roi_pct"),
        (100 * (WIN_PROFIT * unders - overs) / decided).alias("under_roi_pct"))


def team_over_under_record(totals: DataFrame) -> DataFrame:
    """Per team and season: played lined games against the closing total.

    Each game counts once for its home team and once for its away team; the
    two sides are produced by one scan with ``inline`` rather than a union.
    """
    played = totals.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    sides = played.select(
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team")),
            F.struct(F.col("away_team").alias("team")),
        )),
        "season", "actual_total", "closing_total", "over_result", "push",
    )
    counts, share = _outcome_counts()
    return sides.groupBy("team", "season").agg(
        *counts,
        F.avg("actual_total").alias("avg_total"),
        F.avg("closing_total").alias("avg_line"),
        share.alias("over_share"),
    )


def unmatched_quotes(game_lines: DataFrame, games: DataFrame) -> DataFrame:
    """Quote deliveries that can never join a game, with the reason and quote count."""
    parsed = game_lines.select(
        "arrival_seq", F.col("game_id").alias("game_id_text"), "season",
        whole_number("game_id").alias("parsed_id"),
        has_total_count("lines").alias("n_quotes"),
    )
    known = games.where(F.col("game_id").isNotNull()).select(F.col("game_id").alias("parsed_id")).distinct()
    unparsable = parsed.where(F.col("parsed_id").isNull()).withColumn("reason", F.lit("unparsable"))
    absent = (parsed.where(F.col("parsed_id").isNotNull())
              .join(known, "parsed_id", "left_anti")
              .withColumn("reason", F.lit("no_game")))
    return unparsable.unionByName(absent).select(
        "arrival_seq", "game_id_text", "season", "reason", "n_quotes")


SEASON_FEEDS = ("sp", "fpi", "returning")


def unmatched_teams(played: DataFrame, team_game_stats: DataFrame, sp_ratings: DataFrame, fpi_ratings: DataFrame,
                    returning_production: DataFrame) -> DataFrame:
    """Team names that find no row in a feed, with the feed's own spelling of the name where there is one.

    ``played`` holds one row per game; each of its two sides looks for its efficiency by game and team and for its
    ratings by season and team. Names must match exactly. A suggestion differs only in the case of A-Z and in outer
    spaces; of several, the smallest counts. A NULL team matches nothing. Sides are counted per season and team before
    the rating feeds are joined, so a team in very many games is one row there.
    """
    sides = played.select("game_id", "season", F.explode(F.array("home_team", "away_team")).alias("team")).withColumn(
        "name", folded_name("team"))
    in_game = (team_game_stats.where(usable_key("game_id", "team"))
               .groupBy("game_id", folded_name("team").alias("name")).agg(F.collect_set("team").alias("spellings")))
    missing = ~F.coalesce(F.array_contains("spellings", F.col("team")), F.lit(False))
    teams = sides.join(in_game, ["game_id", "name"], "left").groupBy("season", "team", "name").agg(
        F.count(F.lit(1)).alias("all_sides"), F.count_if(missing).alias("advanced_sides"),
        F.min(F.when(missing, F.array_min("spellings"))).alias("advanced_name"))

    rated = [table.where(usable_key(key, "team")).select(F.lit(feed).alias("feed"), F.col(key).alias("season"), "team")
             for feed, table, key in zip(SEASON_FEEDS, (sp_ratings, fpi_ratings, returning_production),
                                         ("year", "year", "season"))]
    in_season = rated[0].unionByName(rated[1]).unionByName(rated[2]).groupBy(
        "season", folded_name("team").alias("name")).agg(*[
            F.collect_set(F.when(F.col("feed") == feed, F.col("team"))).alias(feed) for feed in SEASON_FEEDS])
    found = [F.struct(F.lit("advanced").alias("feed"), F.col("advanced_sides").alias("sides"),
                      F.col("advanced_name").alias("suggestion"))]
    found += [F.struct(F.lit(feed).alias("feed"),
                       F.when(F.array_contains(feed, F.col("team")), F.lit(0)).otherwise(F.col("all_sides")).alias("sides"),
                       F.array_min(feed).alias("suggestion")) for feed in SEASON_FEEDS]
    return (teams.join(in_season, ["season", "name"], "left")
            .select("season", "team", F.inline(F.array(*found))).where(F.col("sides") > 0)
            .select("feed", "season", "team", "sides", "suggestion"))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return totals_dataset(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))


def over_rate_by_season_provider_query(spark: SparkSession, root: str) -> DataFrame:
    """Games, overs, unders, pushes, over share and mean margin by season and provider."""
    return over_rate_by_season_provider(_totals(spark, root))


def team_over_under_record_query(spark: SparkSession, root: str) -> DataFrame:
    """Per team and season, how its played lined games went against the total."""
    return team_over_under_record(_totals(spark, root))


def unmatched_quotes_query(spark: SparkSession, root: str) -> DataFrame:
    """Quote deliveries that can never join a game, with the reason."""
    return unmatched_quotes(read_table(spark, root, "game_lines"), read_table(spark, root, "games"))


def unmatched_teams_query(spark: SparkSession, root: str) -> DataFrame:
    """Team names of played games with a line that find no efficiency, rating or returning-production row."""
    played = games_with_closing_line(read_table(spark, root, "games"), read_table(spark, root, "game_lines")).where(
        F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    return unmatched_teams(played, *[read_table(spark, root, name) for name in (
        "team_game_stats", "sp_ratings", "fpi_ratings", "returning_production")])


# Columns of the totals dataset that come from the game's own row; the closing line is the same whatever row is kept.
GAME_VALUES = ("season", "week", "start_date", "neutral_site", "conference_game", "home_team", "away_team", "home_points",
               "away_points", "venue_id")


def correction_impact(games: DataFrame, game_lines: DataFrame) -> DataFrame:
    """Games whose totals row would differ if the latest delivery counted instead of the first, with totals and labels of both.

    One aggregation finds both deliveries, and only games that were really corrected go on to the join with the closing line.
    A label is NULL for a push or without both scores.
    """
    regular = games.where((F.col("season_type") == "regular") & F.col("game_id").isNotNull())
    row = F.struct(*GAME_VALUES)
    both = regular.groupBy("game_id").agg(F.min_by(row, "arrival_seq").alias("first"), F.max_by(row, "arrival_seq").alias("latest"))
    corrected = both.where(~F.col("first").eqNullSafe(F.col("latest"))).join(closing_line(explode_quotes(game_lines)), "game_id")
    line = F.col("closing_total")
    for side in ("first", "latest"):
        total = points_total(f"{side}.home_points", f"{side}.away_points")
        played = F.col(f"{side}.home_points").isNotNull() & F.col(f"{side}.away_points").isNotNull()
        outcome = F.when(total != line, (total > line).cast("int"))
        corrected = corrected.withColumns({f"{side}_total": total, f"{side}_result": outcome, f"{side}_label": F.when(played, outcome)})
    pairs = {c: (F.col(f"first.{c}"), F.col(f"latest.{c}")) for c in GAME_VALUES}
    pairs |= {c: (F.col("first_total"), F.col("latest_total")) for c in ("actual_total", "actual_total_minus_total")}
    pairs |= {"over_result": (F.col("first_result"), F.col("latest_result")),
              "push": (F.col("first_total") == line, F.col("latest_total") == line)}
    changed = F.array_compact(F.array(*[F.when(~a.eqNullSafe(b), F.lit(c)) for c, (a, b) in sorted(pairs.items())]))
    return corrected.select("game_id", F.col("first.season").alias("season"), changed.alias("changed_columns"),
                            "first_total", "latest_total", "first_label", "latest_label")


def correction_impact_query(spark: SparkSession, root: str) -> DataFrame:
    """Games and training labels that later corrections would change."""
    return correction_impact(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))


def market_bias_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Returns of betting every over or under, by season, provider, conference and neutral games at every level."""
    return market_bias(totals_dataset(read_table(spark, root, "games"), read_table(spark, root, "game_lines")))


def team_rest_days_query(spark: SparkSession, root: str) -> DataFrame:
    """Rest, other games within a week and rest advantage of both teams of every played game."""
    games = first_arrival_games(read_table(spark, root, "games")).withColumn("date", kickoff_timestamp("start_date"))
    return rest_days(games.where("home_points is not null and away_points is not null and date is not null"))


def season_range_quotes_query(spark: SparkSession, root: str) -> DataFrame:
    """Quotes, games and the spread of totals for every range of seasons, from one stored summary per season."""
    path = fresh_output_dir(spark, "season-summaries")
    summarise_seasons(explode_quotes(read_table(spark, root, "game_lines"))).write.parquet(path)
    return answer_ranges(spark.read.parquet(path))


def opponent_adjusted_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    """Offence and defence of every team and season from its regular-season results, adjusted for its opponents."""
    games = first_arrival_games(read_table(spark, root, "games").select(
        "game_id", "arrival_seq", "season", "season_type", "home_team", "away_team", "home_points", "away_points"))
    return adjusted_strength(games.where(
        "season_type = 'regular' AND home_points IS NOT NULL AND away_points IS NOT NULL AND home_team <> away_team"))


def totals_changes(games: DataFrame, game_lines: DataFrame, days: int = 365) -> DataFrame:
    """Rows of the totals dataset that a run on all deliveries adds to or removes from a run ``days`` before the last delivery of a game.

    A line changes when a more preferred bookmaker's quote comes later.
    """
    last = games.agg(F.max("received_at")).first()[0]
    earlier = F.col("received_at") <= F.lit(last).cast("timestamp") - F.expr(f"INTERVAL {days} DAYS")
    return row_changes(totals_dataset(games.where(earlier), game_lines.where(earlier)), totals_dataset(games, game_lines))


def totals_changes_query(spark: SparkSession, root: str) -> DataFrame:
    """What the last year's deliveries have changed in the totals dataset."""
    return totals_changes(read_table(spark, root, "games"), read_table(spark, root, "game_lines"))
