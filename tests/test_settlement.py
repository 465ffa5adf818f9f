"""Results settled on arrival: the stream equals plain SQL however it is cut, and settled results never change."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecast.plans.reference_sql import statement
from linecast.sources.tables import read_table
from linecast.streaming import settlement

from compare import assert_same


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(settlement.settle_results_query(spark, root), root, statement("settle_results_on_arrival")) > 0


def test_settled_results_stay_however_the_streams_are_cut(spark, small_root):
    tables = [read_table(spark, small_root, name).persist() for name in ("games", "game_lines")]
    work = tempfile.mkdtemp(prefix="settle-")
    games, lines, marks, out, ckpt = (os.path.join(work, name) for name in ("games", "lines", "marks", "out", "ckpt"))
    cuts = [r[0] for r in tables[0].selectExpr("explode(percentile_approx(received_at, array(0.3, 0.8)))").collect()]
    settled = {}
    for low, high in zip([None, *cuts], [*cuts, None]):  # each run finds one more part, as after a restart
        for table, path in zip(tables, (games, lines)):
            part = table.where((F.lit(low is None) | (F.col("received_at") >= F.lit(low))) & (F.lit(high is None) | (F.col("received_at") < F.lit(high))))
            part.coalesce(1).write.mode("append").parquet(path)
        settlement.settle_results(spark, games, tables[0].schema, lines, tables[1].schema, marks, out, ckpt)
        now = {r.arrival_seq: r for r in spark.read.schema(settlement.RESULT).parquet(out).collect()}
        assert all(now[seq] == row for seq, row in settled.items()) and len(now) > len(settled)
        settled = now
    settlement.mark_pause(spark, marks, tables[0].agg(F.max("received_at")).first()[0])
    settlement.settle_results(spark, games, tables[0].schema, lines, tables[1].schema, marks, out, ckpt)
    assert_same(spark.read.schema(settlement.RESULT).parquet(out), small_root, statement("settle_results_on_arrival"))
