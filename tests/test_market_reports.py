"""Reports at several levels, schedules, season summaries and published game days against SQL and plain counts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecast.operators.quotes import explode_quotes
from linecast.plans import reports
from linecast.plans.reference_sql import statement
from linecast.sources.tables import read_table
from linecast.streaming import game_days

from compare import assert_same


@pytest.mark.parametrize("name,query", [
    ("correction_impact", reports.correction_impact_query),
    ("market_bias_report", reports.market_bias_report_query),
    ("team_rest_days", reports.team_rest_days_query),
    ("publish_game_days", game_days.publish_game_days_query),
])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query):
    root = request.getfixturevalue(which)
    assert assert_same(query(spark, root), root, statement(name)) > 0


def test_ranges_of_seasons_stay_within_the_stated_error(spark, mid_root):
    rows = reports.season_range_quotes_query(spark, mid_root).collect()
    quotes = explode_quotes(read_table(spark, mid_root, "game_lines")).select("season", "game_id", "over_under").collect()
    seasons = {q.season for q in quotes}
    assert len(rows) == len(seasons) * (len(seasons) + 1) // 2
    for r in rows:
        own = [q for q in quotes if r.first_season <= q.season <= r.last_season]
        games = len({q.game_id for q in own if q.game_id is not None})
        assert r.quotes == len(own) and abs(r.games - games) <= 0.05 * games and r.p10 <= r.median <= r.p90
        for share, value in ((0.1, r.p10), (0.5, r.median), (0.9, r.p90)):
            totals = [q.over_under for q in own]
            assert value in totals
            assert sum(t < value for t in totals) <= (share + 0.01) * len(totals)
            assert sum(t <= value for t in totals) >= (share - 0.01) * len(totals)


def test_a_published_day_never_changes(spark, small_root):
    games = read_table(spark, small_root, "games").persist()
    work = tempfile.mkdtemp(prefix="days-")
    source, out, ckpt = (os.path.join(work, name) for name in ("source", "out", "ckpt"))
    limits = [r[0] for r in games.selectExpr("explode(percentile_approx(received_at, array(0.4, 0.7)))").collect()]
    parts = [games.where(F.col("received_at") < limits[0]), games.where((F.col("received_at") >= limits[0]) & (F.col("received_at") < limits[1])),
             games.where(F.col("received_at") >= limits[1])]
    published = {}
    for part in parts:  # each run finds one more part, as after a restart
        part.coalesce(1).write.mode("append").parquet(source)
        game_days.publish_game_days(spark, source, games.schema, out, ckpt)
        now = {r.day: tuple(r) for r in game_days.read_game_days(spark, out).where("not late").collect()}
        assert all(now[day] == row for day, row in published.items()) and len(now) > len(published)
        published = now
    assert_same(game_days.read_game_days(spark, out), small_root, statement("publish_game_days"))
