"""Mix document sources to target weights in blocks of equally many words.

Each source has a target, its share of all words by weight, but at most ``MAX_PASSES`` times its own
words; the excess goes to the other sources by weight. Blocks of equal size are handed out one after another to
the source with the highest quotient weight / (2 * blocks so far + 1) (the Sainte-Laguë rule), and each run of
handed-out blocks forms a shard, so every shard has whole numbers of blocks in the right proportions. A source
then fills its blocks from its own documents, laid end to end in a seeded order: whole passes first, and for the
rest blocks picked by a seeded hash.

All steps are DataFrame expressions. Running totals over a source are taken in buckets of bounded
size, so a source with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linecast.llm.groups import join_groups
from linecast.session import checkpoint_dir
from linecast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
# Blocks handed out per source on average, and shards that they are dealt to.
BLOCKS_PER_SOURCE = 256
SHARDS = 16
BUCKET_DOCS = 2_000
ORDER_RANGE = 1 << 40
# Shares of texts are added up as whole multiples of one part in this many, so sums don't depend on their order.
SHARE_UNIT = 1 << 20


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 1, 2, 3, 1, ... for the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``source_key, source_size, weight``: one row per source.

    Sources are lined up by how soon they reach their limit as the common level (words per unit of
    weight) rises; the first that stays within it sets the level.
    """
    limit = F.col("source_size") * MAX_PASSES
    line = Window.orderBy(limit / F.col("weight"), "source_key")
    before, everyone = line.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    lined = sources.withColumn("_level", level).withColumn("_fits", limit / F.col("weight") >= F.col("_level"))
    common = F.min_by(F.when(F.col("_fits"), F.col("_level")),
                      F.when(F.col("_fits"), limit / F.col("weight"))).over(everyone)
    return (lined.withColumn("target", F.least(limit.cast("double"), F.coalesce(common, F.lit(0.0)) * F.col("weight")))
            .drop("_level", "_fits"))


def block_quotas(sources: DataFrame) -> DataFrame:
    """``source_key, shard, blocks``, dealt by highest quotients to the sources below their limit."""
    free = sources.where(F.col("target") < F.col("source_size") * MAX_PASSES)
    everyone = Window.partitionBy()
    free = (free.withColumn("_n", F.count("*").over(everyone))
            .withColumn("_share", F.col("target") / F.sum("target").over(everyone)))
    total = F.col("_n") * BLOCKS_PER_SOURCE
    # A source's quotients beyond this many can't be among the highest: seats differ from n/2 more blocks' share by at most a half.
    most = F.ceil(F.col("_share") * (total + F.col("_n") / 2) + 0.5).cast("int")
    quotients = free.select("source_key", total.alias("total"), "target", F.explode(F.sequence(F.lit(0), most)).alias("j"))
    rank = F.row_number().over(Window.orderBy((F.col("target") / (2 * F.col("j") + 1)).desc(), "source_key"))
    dealt = quotients.withColumn("rank", rank).where("rank <= total")
    shard = F.floor((F.col("rank") - 1) * SHARDS / F.col("total")).cast("int")
    return dealt.groupBy("source_key", shard.alias("shard")).agg(F.count("*").alias("blocks"))


def _with_blocks(sources: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add how each source is cut: ``block_words, n_blocks``, its blocks in the mix ``seats``, and ``ends``, the seats up to each shard.

    A source at its limit is one block that is taken whole. One with too little weight for a block is cut once, after its target.
    """
    quota = F.collect_list(F.struct("shard", "blocks"))
    seats = quotas.groupBy("source_key").agg(F.sum("blocks").alias("seats"), quota.alias("quota"))
    ends = F.transform(F.sequence(F.lit(0), F.lit(SHARDS - 1)), lambda shard: F.aggregate(
        F.filter("quota", lambda q: q.shard <= shard), F.lit(0).cast("long"), lambda sum_, q: sum_ + q.blocks))
    everyone = Window.partitionBy()
    words = F.sum(F.when(F.col("seats") > 0, F.col("target"))).over(everyone) / F.sum("seats").over(everyone)
    full, none = F.col("target") >= F.col("source_size") * MAX_PASSES, F.col("seats") == 0
    own = (F.when(full, F.col("source_size").cast("double")).when(none, F.col("target")).otherwise(words))
    return (sources.join(seats, "source_key", "left").withColumn("ends", ends).withColumn("seats", F.coalesce("seats", F.lit(0)))
            .withColumn("block_words", F.greatest(F.lit(1.0), own))
            .withColumn("n_blocks", F.greatest(F.lit(1), F.least(F.ceil(F.col("source_size") / F.col("block_words")), F.when(none, F.lit(2)))).cast("long"))
            .withColumn("full", full).drop("quota"))


def _block_table(sources: DataFrame, seed: int) -> DataFrame:
    """Per source and block of its own words: how often it is taken, for which ``shards``, and the words taken before it.

    A source's blocks fill its seats in the order of a seeded hash, and the seats are those of the shards in turn.
    """
    blocks = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    luck = F.row_number().over(Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed), "source_key", "block"), "block"))
    passes = (F.when(F.col("full"), F.lit(MAX_PASSES)).when(F.col("seats") == 0, (F.col("block") == 0).cast("int"))
              .otherwise(F.least(F.lit(MAX_PASSES), F.floor(F.col("seats") / F.col("n_blocks"))
                                 + (F.col("luck") <= F.col("seats") % F.col("n_blocks")).cast("int"))))
    blocks = blocks.withColumn("luck", luck).withColumn("passes", passes.cast("long"))
    shards = F.transform(F.filter(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda turn: turn < F.col("passes")), lambda turn: F.size(
        F.filter("ends", lambda end: end < turn * F.col("n_blocks") + F.col("luck"))))
    held = F.least("block_words", F.col("source_size") - F.col("block") * F.col("block_words"))
    before = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("source_key", "block", "passes", F.when(F.col("seats") > 0, shards).alias("shards"),
                         F.coalesce(F.sum(held * F.col("passes")).over(before), F.lit(0.0)).alias("taken_before"))


def _source_key(source: Column) -> Column:
    """The source as text that is never NULL; a NULL source has a key of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _with_places(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's figures and ``start``: the words before each document in its source's seeded order."""
    spread = join_groups(sized, sources.drop("source", "weight", "ends", "seats", "full"), "source_key", "n_docs", "order").withColumn(
        "bucket", F.floor(F.col("order") / ORDER_RANGE * F.ceil(F.col("n_docs") / BUCKET_DOCS)).cast("long"))
    bucket = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (spread.groupBy("source_key", "bucket").agg(F.sum("size").alias("words"))
            .select("source_key", "bucket", F.coalesce(F.sum("words").over(bucket), F.lit(0)).alias("before")))
    inside = (Window.partitionBy("source_key", "bucket").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (spread.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(sums, ["source_key", "bucket"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("bucket", "before", "inside"))


def mix_sources(docs: DataFrame, weights=cycling_weights, seed: int = 17) -> DataFrame:
    """How many words a mix of the sources takes from each document.

    Needs ``doc_id``, ``text`` and ``source``. ``weights`` adds a positive ``weight`` to a table with one row per
    ``source``. Returns one row per input row: ``doc_id, source, size, source_size, target, taken, shards``, the last being the shards
    of the mix that its first and last words go to; each shard has the sources in the right proportions. A text that is NULL
    or has no words has size 0, and nothing is taken from it; NULL sources form one source. The same rows and seed give the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long"), _source_key(F.col("source")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(ORDER_RANGE)).alias("order")).checkpoint()
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    named = F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30))
    sources = source_targets(weights(sources.withColumn("source", named))).checkpoint()
    sources = _with_blocks(sources, block_quotas(sources)).checkpoint()
    blocks = _block_table(sources, seed).checkpoint()
    # The words taken before a position: those before its block, and the block's passes times the rest.
    placed = _with_places(sized, sources)
    end = F.greatest(F.col("start") + F.col("size") - 1, F.col("start"))
    for side, at in (("first", F.col("start")), ("last", end)):
        placed = placed.withColumn(side, F.least(F.floor(at / F.col("block_words")), F.col("n_blocks") - 1))
    taken = placed.where("size > 0")
    for side in ("first", "last"):
        found = blocks.select("source_key", F.col("block").alias(side), F.col("passes").alias(f"{side}_passes"), F.col("shards").alias(f"{side}_shards"),
                              F.col("taken_before").alias(f"{side}_before"))
        taken = taken.join(found, ["source_key", side])
    upto = (F.col("last_before") + F.col("last_passes")
            * (F.col("start") + F.col("size") - F.col("last") * F.col("block_words")))
    since = F.col("first_before") + F.col("first_passes") * (F.col("start") - F.col("first") * F.col("block_words"))
    columns = ["doc_id", named.alias("source"), "size", "source_size", "target"]
    words = F.greatest(F.lit(0), F.least(F.floor(upto) - F.floor(since), F.col("size") * MAX_PASSES))
    # Sources without seats in any shard go whole or in a small part; their documents are dealt to the shards by their order.
    dealt = F.when(words > 0, F.array(F.pmod("order", F.lit(SHARDS)).cast("int"))).otherwise(F.array().cast("array<int>"))
    shards = F.coalesce(F.array_sort(F.array_union("first_shards", "last_shards")), dealt)
    return (taken.select(*columns, words.cast("long").alias("taken"), shards.alias("shards"))
            .unionByName(placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), F.array().cast("array<int>").alias("shards"))))


def _whole_copies(mix: DataFrame) -> DataFrame:
    """``doc_id, source, copies``: the shares taken of each source's texts, rounded along a running total.

    A text gets a copy whenever the total of the shares so far passes a half, so its copies are its share rounded down or up.
    Texts next to each other in the order are of similar length. What is rounded away from one therefore comes
    back with another of that length, and a source misses its words by about one text at most.
    """
    checkpoint_dir(mix.sparkSession)
    share = F.round(F.sum("taken") / F.sum("size") * SHARE_UNIT).cast("long")
    texts = (mix.where("size > 0").groupBy("doc_id", "source").agg(share.alias("share"), F.sum("size").alias("size"))
             .withColumn("length", F.floor(F.log2("size"))).withColumn("key", _source_key(F.col("source"))).checkpoint())
    counts = texts.groupBy("key", "length").agg(F.ceil(F.count("*") / BUCKET_DOCS).alias("n_buckets"))
    spread = texts.join(counts, ["key", "length"]).withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.col("n_buckets")))
    earlier = Window.partitionBy("key").orderBy(F.col("length").desc(), "bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (spread.groupBy("key", "length", "bucket").agg(F.sum("share").alias("shares"))
            .select("key", "length", "bucket", F.coalesce(F.sum("shares").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("key", "length", "bucket").orderBy(F.col("size").desc(), "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = F.col("before") + F.col("inside") + SHARE_UNIT // 2
    copies = F.floor(upto / SHARE_UNIT) - F.floor((upto - F.col("share")) / SHARE_UNIT)
    return (spread.withColumn("inside", F.sum("share").over(inside)).join(sums, ["key", "length", "bucket"])
            .select("doc_id", "source", copies.cast("int").alias("copies")))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` (from ``mix_sources``) takes them, in whole documents.

    A document of which a part is taken comes whole or not at all, so that its source still gets its words; some
    documents come up to ``MAX_PASSES`` times.
    """
    copies = _whole_copies(mix).where("copies > 0").select(
        F.col("doc_id").alias("_id"), _source_key(F.col("source")).alias("_source"), F.col("copies").alias("_copies"))
    row = docs.select(F.struct("*").alias("_row"))
    repeated = row.join(copies, F.col("_row.doc_id").cast("long").eqNullSafe(F.col("_id"))
                        & (_source_key(F.col("_row.source")) == F.col("_source")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def mix_sources_query(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all documents takes from each, with weights 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, root, "documents"))
