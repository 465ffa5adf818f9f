"""Hours and bursts of quotes: the stream equals plain SQL, and quotes that come too late are counted apart."""

import datetime as dt
import os
import tempfile

import pytest

from linecast.plans.reference_sql import statement
from linecast.streaming import quote_activity

from compare import assert_same

DELIVERY = "game_id string, season int, received_at timestamp, arrival_seq long, lines array<struct<provider string, spread double, over_under double>>"


@pytest.mark.parametrize("name,query", [
    ("quote_activity_by_hour", quote_activity.quote_activity_by_hour_query),
    ("quote_bursts", quote_activity.quote_bursts_query),
])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query):
    root = request.getfixturevalue(which)
    assert assert_same(query(spark, root), root, statement(name)) > 0


def _stream(spark, summary, schema, deliveries):
    """Publish one file after another and return the published rows and all deliveries. The quotes are made up for the test."""
    work = tempfile.mkdtemp(prefix="quotes-")
    source, out, ckpt = (os.path.join(work, d) for d in ("source", "out", "ckpt"))
    seq = 0
    for batch in deliveries:
        rows = []
        for game, hours in batch:
            seq += 1
            rows.append((game, 2020, dt.datetime(2020, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours), seq, [("a", 1.0, 40.0 + seq)]))
        spark.createDataFrame(rows, DELIVERY).coalesce(1).write.mode("append").parquet(source)
        quote_activity.publish_windows(spark, summary, source, spark.createDataFrame([], DELIVERY).schema, out, ckpt)
    return spark.read.schema(schema).parquet(out), spark.read.schema(DELIVERY).parquet(source)


def test_late_quotes_never_change_a_published_hour(spark):
    published, received = _stream(spark, quote_activity.hourly_activity, quote_activity.HOURS,
                                  [[("1", 0.1), ("2", 0.2), ("1", 5)], [("1", 0.3), ("2", 5.5), ("1", 9)]])
    assert [(r.hour.hour, r.quotes) for r in published.orderBy("hour").collect()] == [(0, 2), (5, 2)]
    assert [(r.hour.hour, r.late_quotes) for r in quote_activity.late_quotes(published, received).collect()] == [(0, 1)]


def test_bursts_span_files_and_end_with_a_pause(spark):
    published, _ = _stream(spark, quote_activity.quote_bursts, quote_activity.BURSTS,
                           [[("1", 0), ("2", 1), ("1", 20)], [("1", 40), ("1", 70), ("x", 71)], [("3", 200)]])
    assert sorted((r.game_id, r.quotes, r.lowest_total, r.highest_total, (r.last_quote - r.first_quote).total_seconds() / 3600)
                  for r in published.collect()) == [(1, 1, 45.0, 45.0, 0.0), (1, 3, 41.0, 44.0, 40.0), (2, 1, 42.0, 42.0, 0.0)]
