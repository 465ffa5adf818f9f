"""Distances between seasons' values against a direct comparison of all values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecast.operators import drift


def test_distance_is_exact_between_few_quantiles(spark, monkeypatch):
    monkeypatch.setattr(drift, "QUANTILES", 4)
    rng = np.random.default_rng(4)
    season = rng.integers(2018, 2021, 900)
    columns = {"moved": rng.normal(size=900) + 0.3 * (season == 2020), "ties": rng.integers(0, 3, 900) / 3, "same": np.zeros(900)}
    table = spark.createDataFrame([(int(s), *map(float, line)) for s, *line in zip(season, *columns.values())], ["season", *columns])
    folds = [(s, int((season < s).sum()), int((season == s).sum())) for s in (2019, 2020)]
    found = {(r.test_season, r.feature): r for r in drift.season_drift(table.repartition(3), list(columns), folds).collect()}
    assert len(found) == 6
    for (test, feature), row in found.items():
        train, own = columns[feature][season < test], columns[feature][season == test]
        gaps = [abs((train <= v).mean() - (own <= v).mean()) for v in columns[feature]]
        assert (row.ks, row.train_mean, row.test_mean) == pytest.approx((max(gaps), train.mean(), own.mean()))


def test_rounding_is_that_of_spark(spark):
    values = [0.0000005, 0.1234565, -0.1234565, 2.5e-7, 1 / 3, 2 / 3, 123456.7654325, 1e12 / 7, 1e300, -0.0, 1.0000015, 4503599627.3704965]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r.v for r in table.select(F.round("v", drift.DECIMALS).alias("v")).collect()] == drift._rounded(np.array(values)).tolist()


def test_values_are_only_moved_where_the_distance_may_grow():
    # Rows by place and season: 0.5 at the first bound may become up to 0.55 just after it, but no more than 0.15 past the second one.
    counts = np.array([[[0, 0], [60, 10], [5, 15], [20, 60], [15, 15]]])
    largest, within = drift._gaps(counts.cumsum(1), np.array([2019, 2020]), [(2020, 100, 100)])
    assert largest[0, 0] == pytest.approx(0.5)
    assert np.flatnonzero(within[0]).tolist() == [2]
