"""Differences between two versions of a table, with repeated rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from linecast.operators.changes import row_changes
from linecast.operators.dedup import first_arrival
from linecast.plans import reports
from linecast.plans.datasets import totals_dataset
from linecast.sources.tables import read_table


def test_repeated_rows_and_nulls_count(spark):
    before, after = (spark.createDataFrame(rows, "a int, b string") for rows in (
        [(1, "x"), (1, "x"), (2, None), (3, "y")], [(1, "x"), (2, None), (4, None), (4, None)]))
    assert sorted(map(tuple, row_changes(before, after).collect()), key=str) == [
        ("added", 2, 4, None), ("removed", 1, 1, "x"), ("removed", 1, 3, "y")]
    assert row_changes(before, before).count() == 0


def _applied(before, changes) -> Counter:
    rows = Counter(map(tuple, before.collect()))
    for r in changes:
        rows[tuple(r)[2:]] += r.copies if r.change == "added" else -r.copies
    assert min(rows.values()) >= 0
    return +rows


def test_changes_turn_one_version_into_the_other(spark, mid_root):
    games, lines = (read_table(spark, mid_root, name) for name in ("games", "game_lines"))
    now = totals_dataset(games, lines)
    expected = Counter(map(tuple, now.collect()))
    # With each game's first quotes only, some lines come from a less preferred bookmaker.
    first = totals_dataset(games, first_arrival(lines, ["game_id"]))
    changes = row_changes(first, now).collect()
    assert {r.change for r in changes} == {"added", "removed"} and _applied(first, changes) == expected

    early = F.col("received_at") <= F.lit(games.agg(F.max("received_at")).first()[0] - dt.timedelta(days=365))
    changes = reports.totals_changes_query(spark, mid_root).collect()
    assert changes and _applied(totals_dataset(games.where(early), lines.where(early)), changes) == expected
