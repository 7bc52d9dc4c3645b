"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Every distinct shingle is hashed once.  Its hash chooses one of 128 buckets,
and each bucket keeps its smallest hash as a 16-bit register: the number of
leading zeros and the first bits after them.  Four registers in a row form a
band; documents that share a band are compared.

1. Documents with equal shingle sets form one class, so copies cost nothing more.
2. All classes of a band value are named after the smallest of them, their
   leader, unless the sketches show that they have next to nothing in common.
   Two classes that share a band value always share its leader.
3. Two classes that are unlike their leader can still be like each other, such as short
   texts made of a sentence that many longer ones quote.  So the classes of every leader
   that turned one away also meet by their rarest shingles: of these, each class takes so
   many that two similar ones always have one in common.  Nobody is turned away here.
4. The classes of one leader are compared exactly on whole shingle sets, through
   an index from shingle to class.  Large groups are dealt out as pairs of blocks,
   so no task holds more than two blocks.  Only a spanning set of links leaves a task.
5. Connected components over the links give the groups of near-duplicates.

With 32 bands a pair at similarity 0.75 is missed about 5 times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.text_arrays import (
    SYMBOLS_ANY_CASE, U64, Words, mix, split_words, text_chunks, window_hashes,
    windows_inside)
from feedworks.operators.graph import connected_components
from feedworks.session import drop_stage, materialize

REGISTERS = 128
MANTISSA_BITS = 10
REGISTERS_PER_BAND = 4
VALUE_BITS = 57
BLOCK_CLASSES = 4096
UNRELATED = 0.3
TALLY_BITS = 22


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their bounds by text.

    A text of fewer than ``size`` words has its whole word sequence as one shingle.
    """
    counts = np.diff(words.bounds)
    first, owner = windows_inside(words.bounds, size)
    hashes, owners = [window_hashes(words.hashes, size)[first]], [owner]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        hashes.append(window_hashes(words.hashes, length)[words.bounds[short]])
        owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(counts) + 1))


def hyperminhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 16-bit registers per set: leading zeros and first bits of each bucket's minimum.

    Register 0 stands for an empty bucket.
    """
    n = len(bounds) - 1
    least = np.full(n * REGISTERS, np.iinfo(np.uint64).max, U64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    np.minimum.at(least, owner * REGISTERS + (hashes & U64(REGISTERS - 1)).astype(np.int64),
                  hashes >> U64(64 - VALUE_BITS))
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = np.maximum((fraction - 0.5) * 2 * (1 << MANTISSA_BITS), 0).astype(np.int64)
    packed = ((VALUE_BITS + 1 - exponent) << MANTISSA_BITS | mantissa) + 1
    packed[least == np.iinfo(np.uint64).max] = 0
    return packed.astype(np.uint16).reshape(n, REGISTERS)


def _sketch(shingle_words: int):
    def run(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                hashes, bounds = shingles(split_words(texts, symbols=SYMBOLS_ANY_CASE),
                                          shingle_words)
                sizes = np.diff(bounds)
                with np.errstate(over="ignore"):
                    sums = [np.concatenate((np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(salt)))))
                            for salt in (0x5BD1E995, 0xC2B2AE35)]
                    names = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], 1)
                bands = hyperminhash(hashes, bounds).view(np.int64)
                rows = batch.slice(texts.first_row, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("text_key"), pa.array(sizes),
                     pa.array([name.tobytes() if size else None
                               for name, size in zip(names, sizes)], pa.binary()),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands.shape[1]),
                         pa.array(bands.ravel()))],
                    ["id", "text_key", "n_shingles", "node", "bands"])
    return run


def rarest(hashes: np.ndarray, bounds: np.ndarray, tally: np.ndarray,
           percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, and the set each belongs to.

    Two sets at ``percent`` similarity share at least that part of either.  With all sets in
    one order, leaving out one shingle less than that part still leaves a shared one.
    ``tally`` only puts frequent shingles last, so its collisions lose nothing.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, tally[_slots(hashes)], owner))
    taken = sizes + 1 + (-percent * sizes) // 100
    first = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes) < np.repeat(taken, sizes)
    return hashes[order][first], owner[first]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - TALLY_BITS)).astype(np.int64)


def _shingle_sets(shingle_words: int):
    def run(batches):
        for batch in batches:
            for texts in text_chunks(batch.column("text")):
                hashes, bounds = shingles(split_words(texts, symbols=SYMBOLS_ANY_CASE),
                                          shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(texts.first_row, len(bounds) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array(hashes.view(np.int64)))],
                    ["node", "shingles"])
    return run


def _tally(batches):
    seen = np.zeros(1 << TALLY_BITS, np.int64)
    for batch in batches:
        hashes = batch.column("shingles").flatten().to_numpy().view(U64)
        seen += np.bincount(_slots(hashes), minlength=len(seen))
    slots = np.flatnonzero(seen)
    for at in range(0, len(slots), 1 << 16):
        part = slots[at:at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part])], ["slot", "n"])


def _rarest(tally, percent: int):
    def run(batches):
        for batch in batches:
            sets = batch.column("shingles")
            bounds = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
            hashes, owner = rarest(sets.flatten().to_numpy().view(U64), bounds, tally.value,
                                   percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("node").take(pa.array(owner))],
                ["shingle", "node"])
    return run


def _stars_by_rare_shingles(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(leader, node) for classes that share one of their rarest shingles with a leader.

    Any two classes of ``texts`` at ``percent`` similarity have a leader in common.
    """
    sets = materialize(texts.mapInArrow(_shingle_sets(shingle_words),
                                        "node binary, shingles array<bigint>"), "shingles")
    seen = (sets.select("shingles").mapInArrow(_tally, "slot bigint, n bigint")
            .groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toArrow())
    tally = np.ones(1 << TALLY_BITS, np.int64)
    tally[seen["slot"].to_numpy()] = seen["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(tally)
    rare = sets.mapInArrow(_rarest(shared, percent), "shingle bigint, node binary")
    leaders = (rare.groupBy("shingle").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader <> last").select("shingle", "leader"))
    stars = materialize(rare.join(leaders, "shingle").where("node <> leader")
                        .select("leader", "node").distinct(), "rare")
    drop_stage(sets)
    return stars


def links_among(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning set of the links between sets: pairs at or above ``percent`` similarity.

    Set i holds hashes[bounds[i]:bounds[i + 1]].  An index from hash to sets
    counts the shared hashes of set i with all sets before it.
    """
    sizes = np.diff(bounds)
    n = len(sizes)
    order = np.argsort(hashes, kind="stable")
    owner = np.repeat(np.arange(n), sizes)[order]
    ordered = hashes[order]
    run = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(ordered) else ordered
    run_start = np.flatnonzero(run)
    run_of = np.empty(len(hashes), np.int64)
    run_of[order] = np.cumsum(run) - 1
    rank = np.empty(len(hashes), np.int64)
    rank[order] = np.arange(len(hashes))
    group = list(range(n))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    for i in range(1, n):
        mine = slice(bounds[i], bounds[i + 1])
        begin = run_start[run_of[mine]]
        earlier = rank[mine] - begin
        ends = np.cumsum(earlier)
        if not len(ends) or not ends[-1]:
            continue
        at = np.arange(ends[-1]) + np.repeat(begin - (ends - earlier), earlier)
        shared = np.bincount(owner[at], minlength=i)
        union = sizes[i] + sizes[:i] - shared[:i]
        for j in np.flatnonzero(100 * shared[:i] >= percent * union).tolist():
            a, b = root(i), root(j)
            if a != b:
                group[a] = b
                links.append((i, j))
    return links


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[bytes, str]]:
    """The texts by class of each successive (leader, low, high) group."""
    key, members = None, {}
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("leader", "low", "high", "node", "text")]
        for leader, low, high, node, text in zip(*columns):
            if (leader, low, high) != key:
                if members:
                    yield members
                key, members = (leader, low, high), {}
            members[node] = text
    if members:
        yield members


def _verify(shingle_words: int, percent: int):
    def run(batches):
        for members in _groups(batches):
            nodes = list(members)
            hashes, bounds = [], [np.zeros(1, np.int64)]
            for texts in text_chunks(pa.array(members.values(), pa.string())):
                h, b = shingles(split_words(texts, symbols=SYMBOLS_ANY_CASE), shingle_words)
                hashes.append(h)
                bounds.append(b[1:] + bounds[-1][-1])
            links = links_among(np.concatenate(hashes), np.concatenate(bounds), percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[i] for i, _ in links], pa.binary()),
                     pa.array([nodes[j] for _, j in links], pa.binary())], ["src", "dst"])
    return run


def _similarity(a: str, b: str):
    """Estimated Jaccard similarity of two lists of bands, corrected for chance agreement.

    Registers of different minima agree about once in 2**MANTISSA_BITS.
    """
    lanes = [f"(shiftrightunsigned({{0}}, {16 * k}) & 65535L)" for k in range(REGISTERS_PER_BAND)]
    same = " + ".join(f"int({x.format('p')} = {x.format('q')} AND {x.format('p')} <> 0)"
                      for x in lanes)
    used = " + ".join(f"int({x.format('p')} <> 0 OR {x.format('q')} <> 0)" for x in lanes)
    total = "aggregate(zip_with({a}, {b}, (p, q) -> {f}), 0, (s, v) -> s + v)"
    agree, of = (F.expr(total.format(a=a, b=b, f=f)) for f in (same, used))
    chance = 1 / (1 << MANTISSA_BITS)
    return (agree / of - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """(id, text_key, n_shingles, component_id, kept) for each row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Two documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100; component_id
    is the smallest id reachable over links, and kept marks the row that has it.
    A text with fewer words is one shingle.  A null or wordless text is linked
    with nothing.  Rows with equal ids are separate documents; a row without an id
    is kept only if nothing it is linked with has one and it is wordless or alone.
    text_key is the text's 64-bit hash, which joins results back to their rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType
    sketched = materialize(rows.mapInArrow(_sketch(shingle_words), T.StructType([
        T.StructField("id", id_type), T.StructField("text_key", T.LongType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])), "sketches")

    classes = (sketched.where(F.col("node").isNotNull()).groupBy("node")
               .agg(F.min(F.struct("text_key", "id")).alias("of"), F.first("bands").alias("bands")))
    members = classes.select("node", F.posexplode("bands").alias("band", "value")).where("value <> 0")
    leaders = (members.groupBy("band", "value")
               .agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    stars = (members.join(leaders, ["band", "value"]).where("node <> leader")
             .select("leader", "node").distinct())
    judged = materialize(
        stars.join(classes.select("node", "bands"), "node")
        .join(classes.select(F.col("node").alias("leader"), F.col("bands").alias("others")),
              "leader")
        .select("leader", "node", (_similarity("bands", "others") >= UNRELATED).alias("alike")),
        "stars")
    places = classes.select("node", "of")
    unsettled = (judged.join(judged.where("NOT alike").select("leader").distinct(), "leader")
                 .select(F.explode(F.array("leader", "node")).alias("node")).distinct()
                 .join(places, "node"))
    by_rare = _stars_by_rare_shingles(
        rows.join(unsettled, (rows["text_key"] == unsettled["of.text_key"])
                  & rows["id"].eqNullSafe(unsettled["of.id"])).select("node", "text"),
        shingle_words, percent)
    related = materialize(judged.where("alike").select("leader", "node").union(by_rare).distinct()
                          .join(places, "node").select("leader", "node", "of"), "related")
    drop_stage(judged)
    drop_stage(by_rare)

    sizes = (related.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
             .select("leader", F.ceil((F.col("n") + 1) / BLOCK_CLASSES).alias("blocks")))
    own = sizes.select("leader").join(
        classes.select(F.col("node").alias("leader"), "of"), "leader").select(
        "leader", F.col("leader").alias("node"), "of")
    dealt = (related.unionByName(own).join(sizes, "leader")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("leader", "node", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"),
                     F.col("of.text_key").alias("text_key"), F.col("of.id").alias("of_id")))
    compared = (rows.join(dealt, (rows["text_key"] == dealt["text_key"])
                          & rows["id"].eqNullSafe(dealt["of_id"]))
                .select("leader", "low", "high", "node", "text")
                .repartition("leader", "low", "high")
                .sortWithinPartitions("leader", "low", "high"))
    links = compared.mapInArrow(_verify(shingle_words, percent), "src binary, dst binary")
    components = connected_components(links)

    labelled = (sketched.drop("bands").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    firsts = labelled.groupBy("component").agg(F.min("id").alias("first_id"))
    out = (labelled.join(firsts, "component", "left")
           .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id"))
                       .otherwise(F.col("first_id")))
           .select("id", "text_key", "n_shingles", "component_id",
                   F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
    drop_stage(related)
    return out


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Shingle count, group and survivor flag of every document of a tables folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), "n_shingles",
                                        "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with one document left of each group of near-duplicates.

    Rows that repeat both doc_id and text count as one document.
    """
    found = near_duplicates(docs)
    gone = found.where(~F.col("kept")).select("id", "text_key").distinct()
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["id"])
                     & (F.xxhash64(docs["text"]) == gone["text_key"]), "left_anti")
    return left.dropDuplicates(["doc_id", "text"])
