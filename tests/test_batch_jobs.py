import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecast.plans import batch_jobs, datasets, ingest
from linecast.plans.reference_sql import statement
from linecast.sources.tables import read_table

from compare import assert_same

QUERIES = [
    ("scan_season_range", batch_jobs.scan_season_range_query),
    ("export_totals_csv", batch_jobs.export_totals_csv_query),
    ("load_training_csv", batch_jobs.load_training_csv_query),
]


@pytest.mark.parametrize("name,query", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, query):
    root = request.getfixturevalue(which)
    n = assert_same(query(spark, root), root, statement(name))
    assert n > 0


def test_raw_tables_replace_only_their_seasons(spark, small_root):
    out = tempfile.mkdtemp(prefix="raw-")
    first = batch_jobs.write_raw_tables_by_season(spark, small_root, 2020, 2021, out).collect()
    batch_jobs.write_raw_tables_by_season(spark, small_root, 2022, 2022, out).collect()
    again = batch_jobs.write_raw_tables_by_season(spark, small_root, 2020, 2021, out).collect()
    assert sorted(first) == sorted(again)
    seasons = {r.season for r in spark.read.parquet(os.path.join(out, "games")).select("season").distinct().collect()}
    assert seasons == {2020, 2021, 2022}
    games = read_table(spark, small_root, "games").where(F.col("season").between(2020, 2021)).count()
    manifest = {(r.table_name, r.season): r.rows for r in first}
    assert manifest[("games", 2020)] + manifest[("games", 2021)] == games


def test_build_datasets_counts_match_queries(spark, small_root):
    out = tempfile.mkdtemp(prefix="build-")
    rows = {r.output: r.rows for r in batch_jobs.build_datasets_for_seasons(spark, small_root, 2022, 2025, out).collect()}
    games = read_table(spark, small_root, "games").where(F.col("season").between(2022, 2025))
    lines = read_table(spark, small_root, "game_lines").where(F.col("season").between(2022, 2025))
    assert rows["totals_dataset"] == datasets.totals_dataset(games, lines).count()
    assert rows["training_dataset"] == datasets.training_dataset(games, lines).count()
    again = {r.output: r.rows for r in batch_jobs.build_datasets_for_seasons(spark, small_root, 2022, 2025, out).collect()}
    assert again == rows


def test_optional_feeds_may_be_absent(spark, small_root):
    root, out = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="raw-")
    for name in ("games", "game_lines", "team_game_stats", "sp_ratings"):
        os.symlink(os.path.join(small_root, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    tables = {r.table_name for r in batch_jobs.write_raw_tables_by_season(spark, root, 2020, 2021, out).collect()}
    assert tables == {"games", "lines", "advanced_stats", "team_sp"}
    assert ingest.ingest_fpi_ratings_query(spark, root).columns == ingest.ingest_fpi_ratings_query(spark, small_root).columns


def test_csv_keeps_any_text(spark):
    # Made-up values that CSV treats specially.
    values = ["A\nB", 'say "no"', "back\\slash", 'end\\', '\\"', " a,b ", "\r\n", "'", None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, home_team string")
    path = tempfile.mkdtemp(prefix="csv-")
    back = batch_jobs.export_totals_csv(table, path)
    assert sorted((int(r.i), r.home_team or None) for r in back.collect()) == list(enumerate(values))
    assert batch_jobs.load_training_csv(spark, path).count() == len(values)


def test_a_range_without_rows_gives_empty_outputs(spark, small_root):
    out = tempfile.mkdtemp(prefix="none-")
    manifest = batch_jobs.write_raw_tables_by_season(spark, small_root, 2030, 2031, out)
    assert manifest.where("season is not null").count() == 0
    rows = {r.output: r.rows for r in batch_jobs.build_datasets_for_seasons(spark, small_root, 2030, 2031, out).collect()}
    assert rows == {"totals_dataset": 0, "training_dataset": 0}


def test_missing_training_csv_is_an_error(spark):
    with pytest.raises(Exception):
        batch_jobs.load_training_csv(spark, "/nonexistent/linecast/training.csv").count()
