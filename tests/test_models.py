"""Model jobs: time-ordered folds, calibrated probabilities, tuning, walk-forward, upcoming games.

Fits here use a few shallow trees (passed as settings) so the suite stays fast;
the properties checked do not depend on the tree count.
"""

import copy
import random

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from linecast.operators.form import form_before, history_at_instants
from linecast.plans import models
from linecast.plans.features import FeatureInputs, upcoming_games


def _planted(spark, n, seed=7):
    """Rows whose label follows the first input, with 10 percent of labels flipped."""
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        x0, x1 = rng.random(), rng.random()
        label = 1 if x0 > 0.5 else 0
        if rng.random() < 0.1:
            label = 1 - label
        rows.append((seq, label, float(label), Vectors.dense([x0, x1])))
    schema = StructType([StructField("seq", LongType()), StructField("went_over", IntegerType()),
                         StructField("label", DoubleType()), StructField("features", VectorUDT())])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def small_rows(spark, small_root):
    rows = models.ModelRows.build(FeatureInputs.read(spark, small_root))
    yield rows
    rows.release()


def test_form_before_matches_history_at_labelled_instants(spark, small_root):
    team_rows = FeatureInputs.read(spark, small_root).team_rows()
    expected = history_at_instants(team_rows)
    probes = team_rows.select("team", "date").where(F.col("date").isNotNull()).distinct()
    got = form_before(team_rows, probes)
    cols = expected.columns
    assert got.count() == expected.count()
    diff = got.select(*cols).exceptAll(expected.select(*cols))
    assert diff.count() == 0


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_upcoming_game_set_matches_brute_force_sql(spark, request, which):
    root = request.getfixturevalue(which)
    from compare import assert_same
    from linecast.plans.features import upcoming_features
    from linecast.plans.reference_sql import statement
    got = upcoming_features(FeatureInputs.read(spark, root)).select("game_id", "season", "ou_line")
    assert assert_same(got, root, statement("upcoming_games")) > 0
