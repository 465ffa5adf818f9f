"""Streaming jobs: the final result equals the batch result, also across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecast.plans import datasets
from linecast.plans.reference_sql import statement
from linecast.sources.tables import read_table
from linecast.streaming import games as game_stream
from linecast.streaming import jobs
from linecast.streaming import totals as totals_stream

from compare import assert_same


@pytest.mark.parametrize("name,query", [
    ("streaming_ingest_games", jobs.streaming_ingest_games_query),
    ("streaming_totals_dataset", jobs.streaming_totals_dataset_query),
], ids=["streaming_ingest_games", "streaming_totals_dataset"])
def test_matches_reference_sql(spark, odd_root, name, query):
    assert assert_same(query(spark, odd_root), odd_root, statement(name)) > 0


def _split_by_arrival(df, folder, parts):
    """Lay the table out as several files in arrival order, one per micro-batch."""
    bounds = df.select(F.min("arrival_seq"), F.max("arrival_seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for k in range(parts):
        part = df.where((F.col("arrival_seq") >= lo + k * step) & (F.col("arrival_seq") < lo + (k + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{k:03d}"))
    return [os.path.join(folder, f"part-{k:03d}") for k in range(parts)]


def test_ingest_resumes_after_a_stop_without_duplicates(spark, small_root):
    games = read_table(spark, small_root, "games")
    work = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(work, "staged")
    parts = _split_by_arrival(games, os.path.join(work, "all"), 4)
    os.makedirs(staged)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # First run sees two of the four arrival slices; the second run sees all four.
    for p in parts[:2]:
        os.rename(p, os.path.join(staged, os.path.basename(p)))
    game_stream.ingest_games_stream(spark, staged + "/*", games.schema, out, ckpt, 1)
    for p in parts[2:]:
        os.rename(p, os.path.join(staged, os.path.basename(p)))
    game_stream.ingest_games_stream(spark, staged + "/*", games.schema, out, ckpt, 1)
    got = game_stream.read_ingested(spark, out)
    assert got.count() == got.select("game_id").distinct().count()
    expected = datasets.first_arrival_games(games).select("game_id", "arrival_seq")
    assert sorted(got.select("game_id", "arrival_seq").collect()) == sorted(expected.collect())


def test_ingest_keeps_games_whose_files_come_in_reverse_order(spark, small_root):
    games = read_table(spark, small_root, "games")
    work = tempfile.mkdtemp(prefix="stream-reverse-")
    parts = _split_by_arrival(games, os.path.join(work, "all"), 4)[::-1]
    staged, out, ckpt = (os.path.join(work, d) for d in ("staged", "out", "ckpt"))
    os.makedirs(staged)
    for half in (parts[:2], parts[2:]):  # the second half after a restart
        for p in half:
            os.rename(p, os.path.join(staged, os.path.basename(p)))
            game_stream.ingest_games_stream(spark, staged + "/*", games.schema, out, ckpt, 1)
    got = game_stream.read_ingested(spark, out)
    expected = datasets.first_arrival_games(games).select("game_id", "arrival_seq")
    assert sorted(got.select("game_id", "arrival_seq").collect()) == sorted(expected.collect())


def test_totals_stream_handles_quotes_before_games(spark, small_root):
    games = read_table(spark, small_root, "games")
    lines = read_table(spark, small_root, "game_lines")
    work = tempfile.mkdtemp(prefix="stream-totals-")
    gdir, ldir = os.path.join(work, "games"), os.path.join(work, "lines")
    _split_by_arrival(games, gdir, 3)
    _split_by_arrival(lines, ldir, 3)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    totals_stream.maintain_totals(spark, gdir + "/*", games.schema, ldir + "/*", lines.schema,
                                  out, ckpt, 1)
    got = totals_stream.read_totals(spark, out)
    batch = datasets.totals_dataset(games, lines).select(*totals_stream.RESULT_COLUMNS)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_compacted_totals_follow_later_batches(spark, small_root):
    games = read_table(spark, small_root, "games")
    lines = read_table(spark, small_root, "game_lines")
    work = tempfile.mkdtemp(prefix="stream-compact-")
    game_parts = _split_by_arrival(games, os.path.join(work, "all-games"), 4)
    line_parts = _split_by_arrival(lines, os.path.join(work, "all-lines"), 4)
    gdir, ldir = os.path.join(work, "games"), os.path.join(work, "lines")
    os.makedirs(gdir)
    os.makedirs(ldir)
    out, ckpt, base = (os.path.join(work, d) for d in ("out", "ckpt", "base"))

    def stage(parts, folder):
        for p in parts:
            os.rename(p, os.path.join(folder, os.path.basename(p)))

    # Half of each feed, a compaction, then the rest of both feeds.
    stage(game_parts[:2], gdir)
    stage(line_parts[:2], ldir)
    totals_stream.maintain_totals(spark, gdir + "/*", games.schema, ldir + "/*", lines.schema,
                                  out, ckpt, 1)
    version = totals_stream.compact_totals(spark, out, base)
    stage(game_parts[2:], gdir)
    stage(line_parts[2:], ldir)
    totals_stream.maintain_totals(spark, gdir + "/*", games.schema, ldir + "/*", lines.schema,
                                  out, ckpt, 1)
    assert spark.read.parquet(out).agg(F.max("batch")).first()[0] > version
    got = totals_stream.read_totals(spark, out, base)
    batch = datasets.totals_dataset(games, lines).select(*totals_stream.RESULT_COLUMNS)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_replayed_batch_writes_nothing_twice(spark, small_root):
    games = read_table(spark, small_root, "games")
    cut = games.select(F.percentile_approx("arrival_seq", 0.5)).first()[0]
    early, late = games.where(F.col("arrival_seq") <= cut), games.where(F.col("arrival_seq") > cut)
    out = os.path.join(tempfile.mkdtemp(prefix="stream-replay-"), "out")
    game_stream.create_output_table(spark, out)
    first = game_stream.first_deliveries(early)
    game_stream.write_new_games(first, 0, out)
    game_stream.write_new_games(first, 0, out)  # the same batch again, as after a failure
    assert game_stream.read_ingested(spark, out).count() == early.select("game_id").distinct().count()
    # The next batch sees every game again (state keeps them); only games first seen late are new.
    both = game_stream.first_deliveries(games)
    game_stream.write_new_games(both, 1, out)
    game_stream.write_new_games(both, 1, out)
    got = game_stream.read_ingested(spark, out)
    expected = datasets.first_arrival_games(games).select("game_id", "arrival_seq")
    assert sorted(got.select("game_id", "arrival_seq").collect()) == sorted(expected.collect())


def test_a_batch_writes_only_new_first_deliveries(spark):
    schema = "game_id long, season int, week int, season_type string, start_date string, home_team string, away_team string, home_points int, away_points int, arrival_seq long"
    work = tempfile.mkdtemp(prefix="stream-changes-")
    source, out, ckpt = (os.path.join(work, d) for d in ("source", "out", "ckpt"))
    # Made up for the test: a first delivery, a later correction with a copy of the first, then an earlier delivery.
    for rows in ([(1, 5), (2, 6)], [(1, 7), (1, 5), (3, 8)], [(2, 4), (3, 9)]):
        games = [(game, 2020, 1, "regular", None, "a", "b", seq, 0, seq) for game, seq in rows]
        spark.createDataFrame(games, schema).coalesce(1).write.mode("append").parquet(source)
        game_stream.ingest_games_stream(spark, source, spark.createDataFrame([], schema).schema, out, ckpt)
    log = spark.read.parquet(out)
    assert sorted((r.batch, r.game_id, r.arrival_seq) for r in log.collect()) == [(0, 1, 5), (0, 2, 6), (1, 3, 8), (2, 2, 4)]
    assert {r.game_id: r.arrival_seq for r in game_stream.read_ingested(spark, out).collect()} == {1: 5, 2: 4, 3: 8}
