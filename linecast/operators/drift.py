"""How far the values of columns have moved between the seasons that a model is trained on and the season it is tested on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values are compared after rounding, so that rounding noise doesn't part equal ones.
DECIMALS = 6
# A column's values are counted between so many of its quantiles.
QUANTILES = 256

Fold = tuple[int, int, int]


def _rounded(values: np.ndarray) -> np.ndarray:
    """As Spark's ``round``, half up by the decimal digits shown; only values near a half or very large ones need these digits."""
    scaled = values * 10.0 ** DECIMALS
    out = np.rint(scaled) / 10.0 ** DECIMALS
    unsure = ~(np.abs(scaled) < 1e11) | (np.abs(np.abs(scaled - np.trunc(scaled)) - 0.5) < 1e-3)
    unit, exact = Decimal(1).scaleb(-DECIMALS), Context(prec=400, rounding=ROUND_HALF_UP)
    for i in np.flatnonzero(unsure):
        out[i] = float(Decimal(repr(float(values[i]))).quantize(unit, context=exact)) if np.isfinite(values[i]) else values[i]
    return out


def _places(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """2i for values between the bounds i - 1 and i, and 2i + 1 for those equal to bound i."""
    return np.searchsorted(bounds, values, "left") + np.searchsorted(bounds, values, "right")


def _shares(upto: np.ndarray, seasons: np.ndarray, fold: Fold) -> tuple[np.ndarray, np.ndarray]:
    """The fold's shares of training rows and of test rows, from numbers of rows with the seasons along the last axis."""
    test, n_train, n_test = fold
    return upto[..., seasons < test].sum(-1) / n_train, upto[..., seasons == test].sum(-1) / n_test


def _gaps(upto: np.ndarray, seasons: np.ndarray, folds: Sequence[Fold]) -> tuple[np.ndarray, np.ndarray]:
    """Per feature and fold the largest distance at the end of a place, and the places inside which one may be larger.

    Both shares only rise within a place, so their distance there is at most the one's last value less the other's first.
    """
    largest, within = [], np.zeros(upto.shape[:2], bool)
    for fold in folds:
        train, test = _shares(upto, seasons, fold)
        largest.append(np.abs(train - test).max(1))
        train_before, test_before = (np.pad(share, ((0, 0), (1, 0)))[:, :-1] for share in (train, test))
        within |= np.maximum(train - test_before, test - train_before) > largest[-1][:, None]
    within[:, 1::2] = False  # a single value
    return np.stack(largest, 1), within


def season_drift(table: DataFrame, features: Sequence[str], folds: Sequence[Fold]) -> DataFrame:
    """``test_season, feature, train_mean, test_mean, ks`` for every fold and feature.

    ``folds`` holds the test season, the number of rows in all earlier seasons and in the test season. ``ks`` is the largest distance between
    the two sides' cumulative shares, over all values. Rows are first counted by season between quantiles of each feature. Only
    values between quantiles where the counts leave room for a larger distance are then moved and put in order.
    """
    spark = table.sparkSession
    dated = table.where("season IS NOT NULL")
    seasons = np.array([r.season for r in dated.select("season").distinct().orderBy("season").collect()])
    values = dated.select("season", *features)
    shares = [k / QUANTILES for k in range(QUANTILES + 1)]
    bounds = [np.unique(_rounded(np.array(line))) for line in values.agg(*[F.percentile_approx(f, shares, 10 * QUANTILES).alias(f) for f in features]).first()]
    shape = (2 * QUANTILES + 3, len(seasons))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(features), *shape), np.int64)
        for batch in batches:
            season = np.searchsorted(seasons, batch["season"])
            for i, f in enumerate(features):
                at = _places(_rounded(batch[f].to_numpy()), bounds[i]) * len(seasons) + season
                total[i] += np.bincount(at, minlength=total[i].size).reshape(shape)
        yield pd.DataFrame({"feature": range(len(features)), "counts": [line.tobytes() for line in total]})

    def added(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(line, np.int64) for line in group["counts"])
        return pd.DataFrame({"feature": group["feature"][:1], "counts": [total.tobytes()]})

    # A fixed number of counts per feature and season.
    schema = "feature int, counts binary"
    counted = {r.feature: r.counts for r in values.mapInPandas(count, schema).groupBy("feature").applyInPandas(added, schema).collect()}
    upto = np.stack([np.frombuffer(counted[i], np.int64).reshape(shape) for i in range(len(features))]).cumsum(1)
    largest, within = _gaps(upto, seasons, folds)

    def inside(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            season = np.searchsorted(seasons, batch["season"])
            for i, f in enumerate(features):
                column = _rounded(batch[f].to_numpy())
                place = _places(column, bounds[i])
                kept = within[i][place]
                yield pd.DataFrame({"feature": i, "place": place[kept], "season": season[kept], "value": column[kept]})

    def ordered(key: tuple[int, int], group: pd.DataFrame) -> pd.DataFrame:
        feature, place = key
        line, order = group["value"].to_numpy(), np.argsort(group["value"].to_numpy())
        last = np.append(np.flatnonzero(np.diff(line[order])), len(line) - 1)
        here = np.cumsum(group["season"].to_numpy()[order][:, None] == np.arange(len(seasons)), axis=0)[last]
        reached = here + (upto[feature, place - 1] if place else 0)
        gaps = [float(np.abs(np.subtract(*_shares(reached, seasons, fold))).max()) for fold in folds]
        return pd.DataFrame({"feature": features[feature], "test_season": [test for test, _, _ in folds], "ks": gaps})

    found = "feature string, test_season int, ks double"
    at_ends = spark.createDataFrame([(f, test, float(largest[i, k])) for i, f in enumerate(features) for k, (test, _, _) in enumerate(folds)], found)
    between = values.mapInPandas(inside, "feature int, place int, season int, value double").groupBy("feature", "place").applyInPandas(ordered, found)
    gaps = at_ends.unionByName(between).groupBy("feature", "test_season").agg(F.max("ks").alias("ks"))

    sums = table.groupBy("season").agg(*[F.sum(f).alias(f) for f in features]).select(
        "season", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("total")) for f in features])))
    means = sums.groupBy("feature").agg(*[mean for test, n_train, n_test in folds for mean in (
        (F.sum(F.when(F.col("season") < test, F.col("total"))) / n_train).alias(f"train_{test}"),
        (F.sum(F.when(F.col("season") == test, F.col("total"))) / n_test).alias(f"test_{test}"))])
    per_fold = F.array(*[F.struct(F.lit(test).alias("test_season"), F.col(f"train_{test}").alias("train_mean"),
                                  F.col(f"test_{test}").alias("test_mean")) for test, _, _ in folds])
    return means.select("feature", F.inline(per_fold)).join(gaps, ["feature", "test_season"]).select(
        "test_season", "feature", "train_mean", "test_mean", "ks")
