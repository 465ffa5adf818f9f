"""Opponent-adjusted ratings against a direct least-squares solution."""

from collections import defaultdict

import numpy as np
import pytest

from linecast.operators import team_strength
from linecast.operators.team_strength import adjusted_strength
from linecast.plans import reports
from linecast.plans.datasets import first_arrival_games
from linecast.sources.tables import read_table

GAME = "season int, home_team string, away_team string, home_points int, away_points int"


def solve(games: list) -> dict:
    """``(offense, defense)`` per season and team, from one dense system per season."""
    seasons = defaultdict(list)
    for g in games:
        seasons[g.season].append(g)
    solution = {}
    for season, rows in seasons.items():
        teams = {t: i for i, t in enumerate(sorted({t for g in rows for t in (g.home_team, g.away_team)}))}
        n = len(teams)
        a, b = np.zeros((2 * len(rows) + 2 * n, 2 * n + 2)), np.zeros(2 * len(rows) + 2 * n)
        for k, g in enumerate(rows):
            h, v = teams[g.home_team], teams[g.away_team]
            a[2 * k, [h, n + v, 2 * n]], b[2 * k] = (1, -1, 1), g.home_points
            a[2 * k + 1, [v, n + h, 2 * n + 1]], b[2 * k + 1] = (1, -1, 1), g.away_points
        a[2 * len(rows):, :2 * n] = np.eye(2 * n)
        x = np.linalg.lstsq(a, b, rcond=None)[0]
        solution |= {(season, t): (x[i], x[n + i]) for t, i in teams.items()}
    return solution


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_equals_the_direct_solution(spark, request, which):
    root = request.getfixturevalue(which)
    played = [g for g in first_arrival_games(read_table(spark, root, "games")).where("season_type = 'regular'").collect()
              if None not in (g.home_points, g.away_points, g.home_team, g.away_team) and g.home_team != g.away_team]
    expected = solve(played)
    rows = reports.opponent_adjusted_ratings_query(spark, root).collect()
    assert {(r.season, r.team) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        assert (r.offense, r.defense) == pytest.approx(expected[r.season, r.team], abs=2e-4)
        assert r.rating == r.offense + r.defense
        assert r.games == sum(r.season == g.season and r.team in (g.home_team, g.away_team) for g in played)


def test_no_games_give_no_ratings(spark):
    assert adjusted_strength(spark.createDataFrame([], GAME)).count() == 0


def test_equal_scores_give_zero(spark):
    games = spark.createDataFrame([(2020, "a", "b", 7, 3), (2020, "b", "c", 7, 3)], GAME)  # made up for the test
    assert {tuple(r) for r in adjusted_strength(games).select("games", "offense", "defense").collect()} == {(1, 0.0, 0.0), (2, 0.0, 0.0)}


def test_a_step_leaves_the_pairings_where_they_are(spark):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairings = spark.createDataFrame([(2020, "a", "b", 1, 0), (2020, "b", "a", 0, 1)],
                                     "season int, team string, opponent string, home long, away long").repartition(partitions, *team_strength.KEY).persist()
    pairings.count()
    state = spark.createDataFrame([(2020, "a", 1, 0, 2.0, 4.0), (2020, "b", 0, 1, 6.0, 8.0)],
                                  "season int, team string, home long, away long, r_off double, r_def double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        step = team_strength._with_products(state, pairings)
        plan = step._jdf.queryExecution().executedPlan().toString()
        found = {r.team: (r.w_off, r.w_def) for r in step.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        pairings.unpersist()
    # The teams' values, what they add to their opponents' sums, and the teams themselves.
    assert plan.count("ENSURE_REQUIREMENTS") == 3, plan
    assert found == {"a": (2.0 - 4.0, 4.0 - 3.0), "b": (6.0 - 2.0, 8.0 - 1.0)}
