"""Bring figures of whole groups back to rows, and small arrays of all tasks together.

Both steps keep their size in check however the rows are spread: a group with a third of all rows is dealt to
many tasks, and the driver only gets one array in the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.session import checkpoint_dir

# No task gets more than about this share of the rows for one group.
LARGE_GROUPS = 1_000
# Arrays that one task, and in the end the driver, puts together.
FAN_IN = 32


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Add the columns of ``groups`` (one row per ``key``, never NULL, with its number of rows in ``size``) to ``rows``.

    Groups with more than a thousandth of all rows, which are fewer than a thousand, are copied for several tasks,
    and their rows are dealt to these by a hash of the column ``spread_by``.
    """
    limit = max(1, (groups.agg(F.sum(size)).first()[0] or 0) // LARGE_GROUPS)
    parts = F.ceil(F.col(size) / limit).cast("int")
    large = groups.where(F.col(size) > limit).select(key, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(large), key, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("_parts")).cast("int"), F.lit(0))).drop("_parts")
    copied = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(copied, [key, "_part"]).drop("_part")


def array_rows(batches: Iterable[pa.RecordBatch], start: Callable[[], np.ndarray | None],
               add: Callable[[np.ndarray | None, pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Fold a task's batches into one array and give it out as a row."""
    total = start()
    for batch in batches:
        if batch.num_rows:
            total = add(total, batch)
    if total is not None:
        yield _packed(total)


def _packed(array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shape": pa.array([list(array.shape)], pa.list_(pa.int64())), "kind": [array.dtype.str],
                            "data": pa.array([array.tobytes()], pa.binary())})


def _unpacked(shape: list[int], kind: str, data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.dtype(kind)).reshape(shape)


def merge_tasks(rows: DataFrame, start, add, merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """Fold all rows into one array: within tasks by ``add``, then ``FAN_IN`` arrays at a time by ``merge``.

    Gives None if there are no rows and ``start`` gives none.
    """
    checkpoint_dir(rows.sparkSession)
    schema = "shape array<long>, kind string, data binary"

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return array_rows(batches, start, add)

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_unpacked(**row) for batch in batches for row in batch.to_pylist()]
        if found:
            yield _packed(merge(found))

    arrays = rows.mapInArrow(fold, schema).checkpoint()
    number = arrays.count()
    while number > FAN_IN:
        arrays = arrays.repartition(math.ceil(number / FAN_IN)).mapInArrow(combine, schema).checkpoint()
        number = arrays.count()
    found = [_unpacked(r["shape"], r["kind"], bytes(r["data"])) for r in arrays.collect()]
    return merge(found) if found else None
