"""Near duplicates: a Jaccard self-join on word n-grams by vertical partitioning.

All n-grams get one global order: those of few texts first, common ones last.
If two sets are similar enough, the first part of either in that order (its
prefix) must share an n-gram with the prefix of the other, so candidates meet
on shared prefix n-grams.  Passages that many texts quote stay out of the
prefixes unless a text consists of little else.

Candidates are verified by vertical partitioning: the order is cut into
fragments, every fragment counts the n-grams a pair shares in it, and the
partial counts are summed per pair, so the links are exact.  Before that, a
short parity bitmap of each set rules out most candidates: the bits in which two
bitmaps differ are a lower bound on the n-grams two sets do not share.

Texts with equal sets are one node from the start.  Within a group that shares
an n-gram every set is first compared with a few hubs of the group; afterwards
only sets that are still in different components are compared.  So thousands of
near copies cost a few comparisons each, and yet no link between components is
missed.

Pages that share a template but differ too much for a link are told apart before
they meet: in the first n-gram that two sets share, all earlier ones of both differ.
Each set's share of the differences that a link allows, less those before the n-gram,
must add up to at least 0 for a pair, so of any two sets that can link one has room
left by itself, and sets without room are only compared with those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapwright.llm.words import Words, blocks, mix, shingles
from mapwright.operators.graph import component_stars
from mapwright.session import stage

FRAGMENTS = 4
HUBS = 4
# Each n-gram flips one of 64 * PARITY_WORDS bits of its set.  Bits in which two
# sets differ are no more than the n-grams they do not share.
PARITY_WORDS = 8
PARITY = [f"parity{i}" for i in range(PARITY_WORDS)]
# The order needs to know which n-grams are common, not how common: one in
# SAMPLE occurrences is counted, and the most frequent n-grams with at least
# COMMON counted occurrences are put last, at most COMMON_LIMIT of them (8 MB).
# Any choice gives the same links; a good one keeps the candidates few.
SAMPLE, COMMON, COMMON_LIMIT = 8, 2, 1_000_000


def _sets(batches, width: int):
    """For each block of texts: the block, its n-grams, where each text's begin,
    and an id of each whole set; equal sets have equal ids."""
    for batch in batches:
        for block in blocks(batch, "text"):
            grams, first = shingles(Words(block.column("text")), width)
            sums = np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
            yield block, grams, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _sizes(docs: DataFrame, width: int) -> DataFrame:
    """One slim row per text: its id, the size of its set and the set's id."""
    def run(batches):
        for block, grams, first, ids in _sets(batches, width):
            size, bits = np.diff(first), 64 * PARITY_WORDS
            flips = np.repeat(np.arange(len(size)), size) * bits + (grams % np.uint64(bits)).astype(np.int64)
            odd = np.bincount(flips, minlength=len(size) * bits).astype(np.uint8) & 1
            parity = np.packbits(odd).view(np.int64).reshape(-1, PARITY_WORDS)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(ids.view(np.int64), mask=size == 0)]
                + [pa.array(c) for c in parity.T], ["doc_id", "n_shingles", "set_id", *PARITY])
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                                "set_id long, " + ", ".join(f"{c} long" for c in PARITY))


def _common(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the common n-grams."""
    def run(batches):
        for _, grams, first, ids in _sets(batches, width):
            pick = mix(grams ^ np.repeat(ids, np.diff(first))) % np.uint64(SAMPLE) == 0
            yield pa.RecordBatch.from_arrays([pa.array(grams[pick].view(np.int64))], ["gram"])
    top = (docs.select("text").mapInArrow(run, "gram long").groupBy("gram").count()
           .where(F.col("count") >= COMMON).orderBy(F.desc("count"), "gram").limit(COMMON_LIMIT))
    return np.sort(top.select("gram").toArrow().column(0).to_numpy().view(np.uint64))


def _prefixes(docs: DataFrame, width: int, percent: int, common) -> DataFrame:
    """The prefix n-grams of every distinct set: gram, set_id, n, position."""
    def run(batches):
        seen = np.zeros(0, np.uint64)
        for _, grams, first, ids in _sets(batches, width):
            size = np.diff(first)
            new = np.zeros(len(ids), bool)
            new[np.unique(ids, return_index=True)[1]] = True
            new &= ~np.isin(ids, seen)
            seen = np.append(seen, ids[new])[-100_000:]
            last = np.zeros(len(grams), bool)
            if len(common.value):
                at = np.minimum(np.searchsorted(common.value, grams), len(common.value) - 1)
                last = common.value[at] == grams
            # Places in the order: the rare n-grams of a set by hash, then its common ones.
            before = np.append(0, np.cumsum(last))
            text = np.repeat(np.arange(len(size)), size)
            lasts = before[:-1] - before[first[text]]
            rares = np.arange(len(grams)) - first[text] - lasts
            position = np.where(last, size[text] - (before[first[text + 1]] - before[first[text]]) + lasts, rares)
            keep = (position <= size[text] - -(-percent * size[text] // 100)) & new[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[keep].view(np.int64)), pa.array(ids[text[keep]].view(np.int64)),
                 pa.array(size[text[keep]].astype(np.int32)), pa.array(position[keep].astype(np.int32))],
                ["gram", "set_id", "n", "position"])
    return docs.select("text").mapInArrow(run, "gram long, set_id long, n int, position int")


def _fragments(docs: DataFrame, width: int) -> DataFrame:
    """The sets cut by the n-gram order: set_id, fragment, grams."""
    shift = np.uint64(64 - (FRAGMENTS - 1).bit_length())

    def run(batches):
        for _, grams, first, ids in _sets(batches, width):
            both = np.repeat(np.arange(len(ids)), np.diff(first)) * FRAGMENTS + (grams >> shift).astype(np.int64)
            opens = np.flatnonzero(np.diff(both, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[both[opens] // FRAGMENTS].view(np.int64)),
                 pa.array((both[opens] % FRAGMENTS).astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(opens, len(both)).astype(np.int32)),
                                          pa.array(grams.view(np.int64)))],
                ["set_id", "fragment", "grams"])
    return docs.select("text").mapInArrow(run, "set_id long, fragment int, grams array<long>").dropDuplicates(
        ["set_id", "fragment"])


def _can_link(a: Column, b: Column, lost: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` can be similar enough when
    ``lost`` n-grams of the two are known not to be shared."""
    shared = (a + b - lost) / 2
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (
        shared * (100 + percent) >= (a + b) * percent)


def _overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Per pair, the n-grams it shares and has in the given fragments."""
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("ga"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("gb"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "na", "nb", F.size(F.array_intersect("ga", "gb")).alias("shared")))
    return partial.groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared"))


def _differ(a: str, b: str) -> Column:
    """In how many bits the parity bitmaps with these suffixes differ."""
    return sum((F.bit_count(F.col(c + a).bitwiseXOR(F.col(c + b))) for c in PARITY), F.lit(0))


def _linked(docs: DataFrame, sets: DataFrame, alive: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs that are similar enough, as ``src`` and ``dst``."""
    spark = docs.sparkSession
    wanted = alive.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # One text stands for each set.
    wanted = sets.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(
        F.min("doc_id").alias("wanted")).select("wanted").distinct()
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["wanted"]), "left_semi")
    fragments = stage(spark, _fragments(texts, width), "ngram-fragments")
    enough = F.col("shared") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent
    return stage(spark, _overlaps(alive, fragments).where(enough)
                 .select(F.col("a").alias("src"), F.col("b").alias("dst")), "ngram-links")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of word ``width``-grams overlap by ``percent``.

    Two texts link when ``100 * |A & B| >= percent * |A | B|``; A-Z count as
    a-z.  Returns one row per input row: ``doc_id``, ``n_shingles`` (the size
    of its set), ``component_id`` (the smallest id reachable over links, its
    own included) and ``copies`` (how many rows have exactly the same set).

    A NULL, empty or blank text has no set and links with nothing.  A row with
    a NULL id takes part and gets its group's smallest id.  Repeated rows are
    copies of each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = stage(spark, _sizes(docs, width), "ngram-sets")
    common = spark.sparkContext.broadcast(_common(docs, width))
    group = Window.partitionBy("gram")
    # Prefix n-grams of at least two different sets, each with one of its hubs.
    draw = F.xxhash64("set_id", F.pmod("gram", F.lit(HUBS)))
    room = F.col("n").cast("long") * (100 - percent) - F.col("position").cast("long") * (100 + percent)
    shared = stage(spark, _prefixes(docs, width, percent, common).repartition("gram").distinct()
                   .withColumn("room", room).withColumn("most_room", F.max("room").over(group))
                   .where("room + most_room >= 0")
                   .withColumns({"hub": F.min(F.struct(draw.alias("draw"), "set_id", "n")).over(group),
                                 "least": F.min("set_id").over(group), "most": F.max("set_id").over(group)})
                   .where("least != most").select("gram", "set_id", "n", "position", "room", "hub.set_id", "hub.n")
                   .toDF("gram", "set_id", "n", "position", "room", "hub", "hub_n"), "ngram-prefixes")
    parity = stage(spark, sets.where("set_id IS NOT NULL").select("set_id", *PARITY).distinct(), "ngram-parity")

    spokes = shared.where(F.col("set_id") != F.col("hub")).select(
        F.least("hub", "set_id").alias("a"), F.greatest("hub", "set_id").alias("b"),
        F.when(F.col("hub") < F.col("set_id"), F.col("hub_n")).otherwise(F.col("n")).alias("na"),
        F.when(F.col("hub") < F.col("set_id"), F.col("n")).otherwise(F.col("hub_n")).alias("nb"))
    spokes = spokes.where(_can_link(F.col("na"), F.col("nb"), F.lit(0), percent)).distinct()
    for side in "ab":
        spokes = spokes.join(parity.toDF(side, *[c + side for c in PARITY]), side)
    spokes = stage(spark, spokes.where(_can_link(F.col("na"), F.col("nb"), _differ("a", "b"), percent))
                   .select("a", "b", "na", "nb"), "ngram-pairs")
    links = _linked(docs, sets, spokes, width, percent)

    found = component_stars(links)
    member = stage(spark, shared.join(found.withColumnRenamed("v", "set_id"), "set_id", "left")
                   .select("gram", "set_id", "n", "position", "room",
                           F.coalesce("label", "set_id").alias("part")), "ngram-parts")
    sizes = member.groupBy("gram", "part").count()
    largest = sizes.groupBy("gram").agg(F.max_by("part", F.struct("count", "part")).alias("main"),
                                        F.count(F.lit(1)).alias("parts")).where("parts > 1")
    open_groups = stage(spark, member.join(largest, "gram").join(parity, "set_id"), "ngram-open")
    columns = ["set_id", "n", "position", "room", "part", *PARITY]
    x = open_groups.where("part != main").select("gram", *[F.col(c).alias(c + "_x") for c in columns])
    y = open_groups.select(F.col("gram").alias("gram_y"), "main", *[F.col(c).alias(c + "_y") for c in columns])
    meets = ((F.col("gram") == F.col("gram_y")) & (F.col("part_x") != F.col("part_y")) & (F.col("room_x") + F.col("room_y") >= 0)
             & ((F.col("part_y") == F.col("main")) | (F.col("set_id_x") < F.col("set_id_y")))
             & _can_link(F.col("n_x"), F.col("n_y"), _differ("_x", "_y"), percent))
    pairs = x.where("room_x >= 0").join(y, meets).unionByName(x.where("room_x < 0").join(y.where("room_y >= 0"), meets))
    swap = F.col("set_id_x") > F.col("set_id_y")
    pairs = pairs.select(
        F.when(swap, F.col("set_id_y")).otherwise(F.col("set_id_x")).alias("a"),
        F.when(swap, F.col("set_id_x")).otherwise(F.col("set_id_y")).alias("b"),
        F.when(swap, F.col("n_y")).otherwise(F.col("n_x")).alias("na"),
        F.when(swap, F.col("n_x")).otherwise(F.col("n_y")).alias("nb")).distinct()
    pairs = pairs.join(spokes.select("a", "b"), ["a", "b"], "left_anti")
    more = _linked(docs, sets, stage(spark, pairs, "ngram-pairs"), width, percent)

    groups = component_stars(links.unionByName(more)).withColumnRenamed("v", "set_id")
    copies = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    labelled = copies.join(groups, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    result = labelled.join(smallest, "label").select("set_id", "component_id", "copies")
    return sets.join(result, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"))


def near_duplicate_documents(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
