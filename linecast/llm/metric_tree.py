"""Exact top-k search by inner product with M-trees.

Vectors get one more component that makes them all equally long; the largest inner products with a query then belong to
the nearest vectors, and a metric tree applies. Vectors near the same pivot form a tree of bounded size: a root, pages with
a centre and a covering radius, and on each page the vectors with their distance to the centre. A query visits pages
in the order of the least distance that the stored radii and parent distances allow, and stops when no page
can hold a better vector. The same bounds spare most computations inside a page where the data are clustered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecast.llm.vectors import is_finite_vector, matrix
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

TREE_VECTORS = 4_096
PAGE_VECTORS = 128
# Trees form around pivots from a bounded sample; more than TREE_VECTORS around one pivot are dealt to several trees.
MAX_PIVOTS = 256
QUERY_BLOCK = 512


class MetricTree:
    """An M-tree over integer vectors that finds the largest inner products."""

    def __init__(self, vectors: np.ndarray, ids: list[list[int]]):
        self.vectors, self.ids = vectors.astype(np.float64), ids
        lengths = (self.vectors ** 2).sum(1)
        self.longest = lengths.max()
        self._points = np.column_stack([self.vectors, np.sqrt(self.longest - lengths)])
        self.root = self._points[0]
        self.pages = [self._page(rows) for rows in self._split(np.arange(len(ids)))]

    def _split(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Halve by the nearer of two far points until a page is small enough."""
        if len(rows) <= PAGE_VECTORS:
            yield rows
            return
        far = self._points[rows[self._far(rows, self._points[rows[0]]).argmax()]]
        one = self._far(rows, far)
        order = np.argsort(one - self._far(rows, self._points[rows[one.argmax()]]), kind="stable")
        yield from self._split(rows[order[:len(rows) // 2]])
        yield from self._split(rows[order[len(rows) // 2:]])

    def _far(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self._points[rows] - point) ** 2).sum(1))

    def _page(self, rows: np.ndarray) -> tuple:
        """``(centre, covering radius, distance to the root, rows, their distances to the centre)``."""
        centre = self._points[rows[((self._points[rows] - self._points[rows].mean(0)) ** 2).sum(1).argmin()]]
        far = self._far(rows, centre)
        return centre, far.max(), float(np.sqrt(((centre - self.root) ** 2).sum())), rows, far

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(-score, id)``, ties by id, without the query's own row."""
        point = np.append(query, 0.0)
        longest = float(query @ query) + self.longest
        slack = 1e-6 * (1 + np.sqrt(longest))  # for rounding in the stored distances
        to_root = float(np.sqrt(((point - self.root) ** 2).sum()))
        best: list[tuple[int, int]] = []
        limit = np.inf
        queue = [(max(0.0, abs(to_root - page[2]) - page[1]), i, None) for i, page in enumerate(self.pages)]
        heapq.heapify(queue)
        while queue:
            least, i, to_centre = heapq.heappop(queue)
            if least > limit + slack:
                break
            centre, radius, _, rows, far = self.pages[i]
            if to_centre is None:  # the stored distances gave a first bound; now take the real one
                to_centre = float(np.sqrt(((point - centre) ** 2).sum()))
                heapq.heappush(queue, (max(0.0, to_centre - radius), i, to_centre))
                continue
            rows = rows[np.abs(to_centre - far) <= limit + slack]
            scores = self.vectors[rows] @ query
            if len(rows) > k + 1:
                scores_floor = np.partition(scores, -k - 1)[-k - 1]
                rows, scores = rows[scores >= scores_floor], scores[scores >= scores_floor]
            best += [(-int(s), v) for s, r in zip(scores.tolist(), rows.tolist()) for v in self.ids[r] if v != own_id]
            best = sorted(best)[:k]
            if len(best) == k:
                limit = np.sqrt(max(0.0, longest + 2 * best[-1][0]))
        return best


def _search_tree(table: pa.Table, k: int) -> pa.Table:
    """Search one tree for a block of queries; query rows have a ``query_id``, the tree's rows have ``ids``."""
    table = table.combine_chunks()
    is_query = table.column("query_id").is_valid().to_numpy(zero_copy_only=False)
    vectors = matrix(table.column("vector").chunk(0))
    own = table.column("ids").filter(pa.array(~is_query)).to_pylist()
    found = []
    if own and is_query.any():
        tree = MetricTree(vectors[~is_query], own)
        queries = table.column("query_id").filter(pa.array(is_query)).to_pylist()
        found = [(q, v, -s) for q, vector in zip(queries, vectors[is_query]) for s, v in tree.search(vector, q, k)]
    columns = np.array(found, np.int64).reshape(-1, 3)
    return pa.table({"query_id": columns[:, 0], "vec_id": columns[:, 1], "score": columns[:, 2]})


def _with_trees(points: DataFrame) -> DataFrame:
    """Add ``tree``: the nearest pivot's tree, or one of several where many vectors are near the same pivot."""
    number = points.count()
    pivots = points.orderBy("order").limit(min(MAX_PIVOTS, number // TREE_VECTORS + 1)).select("vector").toArrow()
    if not pivots.num_rows:
        return points.withColumn("tree", F.lit(0).cast("long"))
    centres = matrix(pivots.column("vector").combine_chunks())
    names = points.columns

    def nearest(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 2_000):
                part = batch.slice(first, 2_000)
                vectors = matrix(part.column("vector"))
                pivot = ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(pivot)], [*names, "pivot"])

    near = points.mapInArrow(nearest, points.withColumn("pivot", F.lit(0).cast("long")).schema).checkpoint()
    sizes = near.groupBy("pivot").agg(F.ceil(F.count("*") / TREE_VECTORS).alias("parts"))
    return near.join(F.broadcast(sizes), "pivot").withColumn(
        "tree", F.xxhash64("pivot", F.pmod("order", "parts"))).drop("pivot", "parts")


def _whole_rows(table: DataFrame) -> DataFrame:
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    return table.select("vec_id", "vector").where(whole).distinct()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each query, itself left out.

    Both tables have ``vec_id long`` and ``vector array<long>``; other columns are ignored. A query needn't be a row of
    ``vectors``. Components that a shorter vector lacks count as 0. Rows with a NULL id, vector or component take no
    part, and a row that is repeated whole counts once.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores go to the smaller id. A query with fewer
    than k other rows gets them all. Of equal vectors only the k + 1 smallest ids can count, and only they are kept.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors, queries = _whole_rows(vectors), _whole_rows(queries)
    longest = F.lit(vectors.select("vector").unionByName(queries.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 0)
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), longest - F.size("vector")))
    vectors, queries = vectors.withColumn("vector", full), queries.withColumn("vector", full)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = (vectors.withColumn("place", smallest).where(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
              .withColumn("order", F.xxhash64("vector")).checkpoint())
    trees = _with_trees(points).select("tree", "vector", "ids").checkpoint()
    names = trees.select("tree").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .join(F.broadcast(names.agg(F.collect_set("tree").alias("trees"))))
             .select(F.explode("trees").alias("tree"), "block", "vector", F.lit(None).cast("array<long>").alias("ids"),
                     F.col("vec_id").alias("query_id")))
    rows = trees.select("tree", every, "vector", "ids", F.lit(None).cast("long").alias("query_id"))

    def search(table: pa.Table) -> pa.Table:
        return _search_tree(table, k)

    found = (rows.unionByName(asked).groupBy("tree", "block")
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_query(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, on components in steps of 1/256."""
    rows = read_table(spark, root, "embeddings").where(is_finite_vector(F.col("embedding")))
    rows = rows.select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(rows, rows.where("vec_id % 50 = 0"))
