import pytest

from linecast.plans import datasets, ingest, reports
from linecast.plans.reference_sql import statement
from linecast.sources.tables import read_table

from compare import assert_same

QUERIES = [
    ("closing_line", datasets.closing_line_query),
    ("totals_dataset", datasets.totals_dataset_query),
    ("labelled_games", datasets.labelled_games_query),
    ("training_dataset", datasets.training_dataset_query),
    ("first_arrival_games", datasets.first_arrival_games_query),
    ("totals_over_rate_by_season_provider", reports.over_rate_by_season_provider_query),
    ("team_over_under_record", reports.team_over_under_record_query),
    ("unmatched_quotes", reports.unmatched_quotes_query),
    ("unmatched_teams", reports.unmatched_teams_query),
    ("ingest_games", ingest.ingest_games_query),
    ("ingest_lines", ingest.ingest_lines_query),
    ("ingest_advanced_stats", ingest.ingest_advanced_stats_query),
    ("ingest_sp_ratings", ingest.ingest_sp_ratings_query),
    ("ingest_fpi_ratings", ingest.ingest_fpi_ratings_query),
    ("ingest_returning_production", ingest.ingest_returning_production_query),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), root, statement(name))
    assert n > 0


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_optional_feeds_never_change_the_row_count(spark, request, which):
    root = request.getfixturevalue(which)
    games, lines = read_table(spark, root, "games"), read_table(spark, root, "game_lines")
    bare = datasets.training_dataset(games, lines)
    full = datasets.training_dataset(games, lines, **datasets.training_inputs(spark, root))
    assert bare.count() == full.count() > 0
    assert full.select("game_id").distinct().count() == full.count()


def test_unmatched_teams_suggest_the_feeds_spelling(spark):
    # Made-up teams: one spelled differently in each feed, one without a name and one that a feed knows.
    played = spark.createDataFrame([(1, 2020, "Ohio ", "Iowa"), (2, 2020, "Ohio ", None)],
                                   "game_id long, season int, home_team string, away_team string")
    stats = spark.createDataFrame([(1, "OHIO"), (1, "Iowa"), (2, "Ohio"), (2, "Ohio ")], "game_id long, team string")
    by_year = spark.createDataFrame([(2020, "Ohio"), (2020, "ohio"), (2020, "Iowa"), (2021, "Ohio ")], "year int, team string")
    rows = reports.unmatched_teams(played, stats, by_year, by_year.limit(0), by_year.withColumnRenamed("year", "season"))
    assert {(r.feed, r.team, r.sides, r.suggestion) for r in rows.collect()} == {
        ("advanced", "Ohio ", 1, "OHIO"), ("advanced", None, 1, None),
        ("sp", "Ohio ", 2, "Ohio"), ("sp", None, 1, None),
        ("fpi", "Ohio ", 2, None), ("fpi", "Iowa", 1, None), ("fpi", None, 1, None),
        ("returning", "Ohio ", 2, "Ohio"), ("returning", None, 1, None)}


def test_game_rows_move_once_per_side_however_many_ratings_are_attached(spark):
    # Made up for the test; "b" has no SP+ rating and no efficiency, "a" no FPI.
    games = spark.createDataFrame(
        [(1, 2020, 1, "regular", "2020-09-05T16:00:00.000Z", False, True, "a", "b", 21, 14, None, None, 1)],
        "game_id long, season int, week int, season_type string, start_date string, neutral_site boolean, conference_game boolean, "
        "home_team string, away_team string, home_points int, away_points int, venue string, venue_id long, arrival_seq long")
    quotes = spark.createDataFrame([(1, "Bovada", -3.0, 40.5, 1, 0)],
                                   "game_id long, provider string, spread double, over_under double, arrival_seq long, qpos int")

    def table(keys, group, row):
        return spark.createDataFrame([row + tuple(float(i) for i in range(len(group)))],
                                     ", ".join([keys, "team string", *[f"{src} double" for src, _ in group]]))

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        training = datasets.training_dataset(
            games, quotes=quotes, advanced_stats=table("game_id long", datasets.EFFICIENCY_GROUP, (1, "a")),
            sp_ratings=table("season int", datasets.SP_GROUP, (2020, "a")), fpi_ratings=table("season int", datasets.FPI_GROUP, (2020, "b")))
        plan = training._jdf.queryExecution().executedPlan().toString()
        row = training.first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # Per side one move of the games and one of the ratings.
    assert [sum(f"{side}_team" in line for line in moves) for side in ("home", "away")] == [2, 2], plan
    assert (row.home_ppa_offense, row.home_success_rate, row.away_success_rate) == (0.0, 1.0, None)
    assert (row.home_sp_ranking, row.away_sp_ranking, row.home_fpi_resume_rank, row.away_fpi_resume_rank) == (1.0, None, None, 1.0)
