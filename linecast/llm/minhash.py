"""Near-duplicate documents by bottom-k sketches and exact confirmation.

One hash function orders all word shingles. A document's sketch holds its k smallest
shingle hashes, and the k smallest hashes of two sketches together are a fair sample of
both documents' union, which gives an estimate of their similarity.

1. Documents with the same shingle set form one class, so copies are compared once.
2. Similar sets share most of their retained values. Each class therefore enters only
   the inverted lists of its rarest values, as many as make a shared list certain when at least
   as many values agree as a similar pair must share (``least_shared``). Passages that many unlike documents share stay out of this.
3. In every list, each class is compared with the list's earliest document: estimate first,
   then the exact similarity on full sets. This takes as many pairs as list entries.
4. Where a list still falls into several components, the classes outside the earliest document's
   component are compared with the whole list inside tasks of bounded size. Only links that
   join two components leave the task, so a group of near copies never becomes all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.components import connected_components
from linecast.llm.words import block_shingles, block_words, mix, text_blocks
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

SKETCH_SIZE = 64
# Similar documents that share too few of their sampled shingles to be compared: less than one pair in two million.
MISSED_SHARE = 4e-7
# Pairs estimated this many deviations below the threshold are not worth an exact comparison.
ESTIMATE_DEVIATIONS = 6
# Shingles that one comparison task holds of either side.
BLOCK_SHINGLES = 400_000
# Ids (8 bytes each) that are sent to every executor at most; a longer list is joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())


def _sketch_batches(batches: Iterator[pa.RecordBatch], width: int, size: int | None) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a hash of the set, and its ``size`` smallest hashes (all of them for None)."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            values, first = block_shingles(block_words(block), width)
            counts = np.diff(first)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mix(values.view(np.uint64)), out=sums[1:])
            node = mix(sums[first[1:]] - sums[first[:-1]] + counts.astype(np.uint64)).view(np.int64)
            kept = counts if size is None else np.minimum(counts, size)
            place = np.arange(len(values)) - np.repeat(first[:-1], counts)
            values = values[place < np.repeat(kept, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first_row, block.size), pa.array(counts, pa.int64()),
                 pa.array(node), pa.ListArray.from_arrays(_offsets(kept), pa.array(values))],
                ["doc_id", "n_shingles", "node", "shingles"])


def shingle_sets(docs: DataFrame, width: int, size: int | None = None) -> DataFrame:
    """``doc_id, n_shingles, node, shingles``: the set's size, identity and (smallest) hashes."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_sketch_batches, width=width, size=size),
        "doc_id long, n_shingles long, node long, shingles array<long>")


def least_shared(percent: int) -> int:
    """Sampled shingles that two documents with this similarity share, but for the least lucky ``MISSED_SHARE`` of pairs.

    Of the union's ``SKETCH_SIZE`` smallest hashes, each lies in both sets with the probability ``percent / 100``.
    """
    share, missed = percent / 100, 0.0
    for shared in range(SKETCH_SIZE + 1):
        missed += math.comb(SKETCH_SIZE, shared) * share ** shared * (1 - share) ** (SKETCH_SIZE - shared)
        if missed > MISSED_SHARE:
            return shared
    return SKETCH_SIZE


def _list_entries(classes: DataFrame, percent: int) -> DataFrame:
    """``value, node, first_doc``: each class under the rarest values of its sketch."""
    entries = classes.select("node", F.explode("shingles").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    found = entries.join(shared, "value").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("df", "value"))).alias("found"))
    found = found.join(classes.select("node", "first_doc", "n_shingles"), "node")
    held = F.least("n_shingles", F.lit(SKETCH_SIZE))
    least = F.least(F.lit(least_shared(percent)), F.ceil(F.col("n_shingles") * percent / 100))
    # Values that no other class has are the rarest of all; they fill the first places.
    places = F.greatest(F.lit(0), held - least + 1 - (held - F.size("found"))).cast("int")
    return found.select("node", "first_doc", F.explode(F.slice("found", F.lit(1), places)).alias("f")).select(
        "node", "first_doc", F.col("f.value").alias("value"))


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    """``pivot, node``: every class with the earliest class of each of its lists."""
    pivots = (entries.groupBy("value").agg(F.min_by("node", "first_doc").alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return entries.join(pivots, "value").where("node <> pivot").select("pivot", "node").distinct()


def _similar(percent: int):
    both = F.size(F.array_intersect("a.shingles", "b.shingles"))
    return both * 100 >= (F.size("a.shingles") + F.size("b.shingles") - both) * percent


def _links_to_pivots(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that pass the estimate from the union's sketch and then the exact comparison."""
    sketches = classes.select("node", "shingles")
    joined = (pairs.join(sketches.alias("a"), F.col("pivot") == F.col("a.node"))
              .join(sketches.alias("b"), pairs["node"] == F.col("b.node")))
    union = F.slice(F.array_sort(F.array_union("a.shingles", "b.shingles")), 1, SKETCH_SIZE)
    hits = F.size(F.array_intersect(F.array_intersect("a.shingles", "b.shingles"), union))
    slack = ESTIMATE_DEVIATIONS * math.sqrt(percent / 100 * (1 - percent / 100) / SKETCH_SIZE)
    likely = joined.where(hits >= F.size(union) * (percent / 100 - slack)).select("pivot", pairs["node"])
    return (likely.join(sets.alias("a"), F.col("pivot") == F.col("a.node"))
            .join(sets.alias("b"), likely["node"] == F.col("b.node"))
            .where(_similar(percent)).select(F.col("pivot").alias("a"), likely["node"].alias("b")))


def _links_in_block(table: pa.Table, percent: int) -> pa.Table:
    """Links between different components from the ``left`` rows to the other rows of one block."""
    table = table.combine_chunks()
    left = table.column("left").to_numpy()
    component = table.column("component").to_numpy()
    lists = table.column("shingles").chunk(0)
    bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    sizes = np.diff(bounds)
    rows = np.flatnonzero(~left)
    owner = np.repeat(np.arange(len(left)), sizes)
    use = ~left[owner]
    flat, owner = values[bounds[0]:bounds[-1]][use], owner[use]
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    links: set[tuple[int, int]] = set()
    for i in np.flatnonzero(left):
        own = values[bounds[i]:bounds[i + 1]]
        low, high = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        runs = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        both = np.bincount(owner[at], minlength=len(left))[rows]
        linked = both * 100 >= (sizes[rows] + sizes[i] - both) * percent
        for other in np.unique(component[rows[linked]]):
            if other != component[i]:
                links.add((max(component[i], other), min(component[i], other)))
    pairs = np.array(sorted(links), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links_across(pairs: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that a list still falls into, as pairs of components."""
    members = pairs.unionByName(pairs.select("pivot", F.col("pivot").alias("node")).distinct())
    known = components.select("node", "component")
    members = (members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .join(known.select(F.col("node").alias("pivot"), F.col("component").alias("home")), "pivot", "left")
               .withColumn("left", F.col("component") != F.coalesce("home", "pivot")))
    members = members.join(sets.select("node", F.size("shingles").alias("size")), "node")
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_all"),
        F.ceil(F.sum(F.when(F.col("left"), F.col("size"))) / BLOCK_SHINGLES).cast("int").alias("n_left"),
    ).where("n_left > 0")
    members = members.join(blocks, "pivot")
    def place(n: str):
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def links(table: pa.Table) -> pa.Table:
        return _links_in_block(table, percent)

    whole = members.select("pivot", "node", "component", F.lit(False).alias("left"),
                           place("n_all").alias("i"), every("n_left").alias("j"))
    rest = members.where("left").select("pivot", "node", "component", F.lit(True).alias("left"),
                                        place("n_left").alias("j"), every("n_all").alias("i"))
    return (whole.unionByName(rest).join(sets, "node").select("pivot", "i", "j", "left", "component", "shingles")
            .groupBy("pivot", "i", "j").applyInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose word-shingle sets have at least ``similarity`` in common.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks the document of that id. A text that is NULL or has no words has
    no shingles and forms its own component. Repeated rows are copies of each other.
    A row with a NULL id takes part, is never kept, and has a NULL component if nothing with an id is linked to it.
    """
    checkpoint_dir(docs.sparkSession)
    percent = round(similarity * 100)
    sketches = shingle_sets(docs, width, SKETCH_SIZE).checkpoint()
    firsts = (sketches.where("n_shingles > 0").groupBy("node", "n_shingles")
              .agg(F.min("doc_id").alias("first_doc")))
    classes = (sketches.join(firsts, ["node", "n_shingles"])
               .where(F.col("doc_id").eqNullSafe(F.col("first_doc")))
               .select("node", "first_doc", "n_shingles", "shingles").dropDuplicates(["node"]))
    classes = classes.checkpoint()
    pairs = _pivot_pairs(_list_entries(classes, percent)).checkpoint()
    involved = pairs.select("node").unionByName(pairs.select(F.col("pivot").alias("node"))).distinct()
    chosen = classes.join(involved, "node", "left_semi").select(F.col("first_doc").alias("doc_id")).checkpoint()
    chosen = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = (shingle_sets(texts.join(chosen, "doc_id", "left_semi"), width)
            .select("node", "shingles").dropDuplicates(["node"]).checkpoint())
    near = connected_components(_links_to_pivots(pairs, classes, sets, percent))
    across = connected_components(_links_across(pairs, near, sets, percent))
    across = across.select(F.col("node").alias("component"), F.col("component").alias("final"))
    return _label(sketches, firsts, near, across)


def _label(sketches: DataFrame, firsts: DataFrame, near: DataFrame, across: DataFrame) -> DataFrame:
    """Every document with the smallest id of its component."""
    rooted = (firsts.join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .join(across, "component", "left").withColumn("root", F.coalesce("final", "component")))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def keep_first_of_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``groups`` (from ``near_duplicates``) keeps: one of each group.

    Of rows that repeat an id one stays, always the same. Rows with a NULL id can't be told apart and all stay.
    """
    row = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"))
    kept = groups.where("kept").select(F.col("doc_id").alias("_id")).distinct()
    one = row.where("_id is not null").join(kept, "_id", "left_semi").groupBy("_id").agg(F.min_by("_row", F.xxhash64("_row.text")).alias("_row"))
    return one.select("_row.*").unionByName(docs.where(F.col("doc_id").isNull()))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents grouped by near-identical text, on four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)
