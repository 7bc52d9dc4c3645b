"""Near-duplicate vectors by learned binary codes, confirmed on the vectors themselves.

1. Equal vectors form one class, so copies cost nothing more.
2. Iterative quantisation learns rotations on a bounded sample: each turns the axes until
   the signs of the coordinates say as much as possible about a vector.  The signs are its
   code.  Two vectors at a given angle differ in about angle / 180 degrees of their bits.
3. The code is cut into keys, one for each hash table.  Vectors with an equal key are
   compared by the Hamming distance of their whole codes, and close ones are joined to groups.
   The number of tables follows from the wanted recall.
4. Only the members of these groups have their vectors sent on.  Every pair within a group is
   compared in double precision.  This also finds pairs that share no key themselves.
5. Connected components over the confirmed links give the result.

Keys shared by many vectors and large groups are dealt out as pairs of blocks, so a task holds
two blocks at most, and only one row per vector leaves it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.vectors import common_length, directions, is_finite, matrix
from feedworks.operators.graph import connected_components
from feedworks.session import drop_stage, materialize

COSINE = 0.95
RECALL = 0.98
SAMPLE_VECTORS = 20_000
TURNS = 30
CODE_AXES = 64
KEY_BITS = 12, 30
BLOCK_ROWS = 8192
STRIP_ROWS = 512


def learn_rotations(sample: np.ndarray, bits: int, seed: int = 7) -> np.ndarray:
    """Directions whose signs make up the code: ``bits`` columns, in rotations of the main axes.

    The planes pass through the origin, so the share of differing bits depends on the angle only.
    """
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :CODE_AXES]
    reduced = sample @ axes
    rng = np.random.default_rng(seed)
    found = []
    while sum(f.shape[1] for f in found) < bits:
        rotation, _ = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2))
        for _ in range(TURNS):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        found.append(axes @ rotation)
    return np.concatenate(found, 1)[:, :bits]


def tables_needed(cosine: float, key_bits: int, recall: float) -> int:
    """Tables until a pair at ``cosine`` shares a key with probability ``recall``."""
    same_key = (1 - math.acos(cosine) / math.pi) ** key_bits
    return math.ceil(math.log(1 - recall) / math.log1p(-same_key))


def distance_limit(cosine: float, bits: int) -> int:
    """Differing bits that a pair at ``cosine`` stays within, but for a few in a million."""
    differ = math.acos(cosine) / math.pi
    return math.ceil(bits * differ + 4.5 * math.sqrt(bits * differ * (1 - differ)))


def _encode(planes, key_bits: int, length: int):
    """The code of each vector and its keys, each with the number of its table before it."""
    def run(batches):
        weights = 1 << np.arange(key_bits, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = directions(matrix(batch.column("vector"), length)) @ planes.value >= 0
            packed = np.packbits(signs, axis=1)
            packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
            keys = signs.reshape(len(signs), -1, key_bits) @ weights
            keys |= np.arange(keys.shape[1]) << key_bits
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([code.tobytes() for code in packed], pa.binary()),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]),
                     pa.array(keys.ravel()))], ["node", "code", "keys"])
    return run


def _dealt(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Bring the rows of each group together, large groups as pairs of blocks (low, high)."""
    large = (rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
             .where("blocks > 1"))
    return (rows.join(large, group, "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other")
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))


def _whole_groups(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Successive groups with the number of each row's group; small groups come together."""
    def runs(rows: pa.Table, last: bool) -> Iterator[tuple[pa.Table, np.ndarray]]:
        keys = np.stack([rows[c].to_numpy() for c in (group, "low", "high")])
        number = np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))))
        begins = np.flatnonzero(np.diff(number, prepend=-1))
        ends = np.append(begins[1:], len(number))
        start = 0
        for end in ends if last else ends[:-1]:
            if end - start >= STRIP_ROWS or end == len(number):
                yield rows.slice(start, end - start), number[start:end]
                start = end
        left.append(rows.slice(start))

    left: list[pa.Table] = []
    for batch in batches:
        left.append(pa.Table.from_batches([batch]))
        if sum(len(t) for t in left) >= STRIP_ROWS:
            rows = pa.concat_tables(left).combine_chunks()
            left.clear()
            yield from runs(rows, last=False)
    if sum(len(t) for t in left):
        yield from runs(pa.concat_tables(left).combine_chunks(), last=True)


def least_reachable(linked: np.ndarray, rows: np.ndarray, others: np.ndarray, n: int) -> np.ndarray:
    """For each of n items, the least one reachable; linked[i, j] joins rows[i] with others[j]."""
    label = np.arange(n)
    while True:
        before = label.copy()
        for at in range(0, len(rows), STRIP_ROWS):
            part = linked[at:at + STRIP_ROWS]
            mine = rows[at:at + STRIP_ROWS]
            label[mine] = np.minimum(label[mine],
                                     np.where(part, label[others], n).min(1, initial=n))
            label[others] = np.minimum(label[others],
                                       np.where(part, label[mine][:, None], n).min(0, initial=n))
        label = label[label]
        if (label == before).all():
            return label


def _linked_rows(group: str, column: str, prepare: Callable, alike: Callable):
    """(node, least, links): each linked row, the first row it reaches and its links' copies."""
    def run(batches):
        for rows, number in _whole_groups(batches, group):
            values, block = prepare(rows[column]), rows["block"].to_numpy()
            split = rows["low"].to_numpy() != rows["high"].to_numpy()
            strips = [np.flatnonzero(~split)]
            strips += [np.flatnonzero(split & (number == g)) for g in np.unique(number[split])]
            copies = rows["copies"].to_numpy()
            for mine in strips:
                first = others = mine
                if len(mine) and split[mine[0]]:
                    is_low = block[mine] == rows["low"][int(mine[0])].as_py()
                    first, others = mine[is_low], mine[~is_low]
                if not len(first) or not len(others):
                    continue
                linked = np.empty((len(first), len(others)), bool)
                for at in range(0, len(first), STRIP_ROWS):
                    part = first[at:at + STRIP_ROWS]
                    linked[at:at + STRIP_ROWS] = (alike(values[part], values[others])
                                                  & (number[part][:, None] == number[others])
                                                  & (part[:, None] != others))
                found = np.zeros(len(number), np.int64)
                found[first] = linked @ copies[others]
                if others is not first:
                    found[others] = copies[first] @ linked
                least = least_reachable(linked, first, others, len(number))
                hit = np.flatnonzero(found)
                nodes = rows["node"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(pa.array(hit)), nodes.take(pa.array(least[hit])), pa.array(found[hit])],
                    ["node", "least", "links"])
    return run


def _close_codes(limit: int):
    def alike(a, b):
        return sum(np.bitwise_count(a[:, k, None] ^ b[:, k]).astype(np.uint16)
                   for k in range(a.shape[1])) <= limit
    return lambda codes: np.frombuffer(b"".join(codes.to_pylist()), np.uint64).reshape(
        len(codes), -1), alike


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = COSINE, recall: float = RECALL,
                 sample_vectors: int = SAMPLE_VECTORS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``; of the pairs right at that
    limit at least ``recall`` are found, of closer ones more, and nothing below it.  n_links
    counts the other rows linked directly, component_id is the smallest id reachable and kept
    marks the rows that have it.  Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing, nor are those of an unusual length.  Rows with equal
    ids are separate vectors.  Rotations are learned on about ``sample_vectors`` vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    usable = rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    length = common_length(usable, "vector")
    usable = usable.where(F.size("vector") == length)
    classes = materialize(
        usable.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")

    n = classes.count()
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) < min(1.0, sample_vectors / max(n, 1)) * (1 << 40)
    sample = directions(matrix(classes.where(drawn).limit(2 * sample_vectors).select("vector")
                               .toArrow()["vector"], length)) if n else np.zeros((0, 1))
    key_bits = min(max(math.ceil(math.log2(max(n, 2))), KEY_BITS[0]), KEY_BITS[1])
    bits = key_bits * tables_needed(cosine, key_bits, recall)
    planes = spark.sparkContext.broadcast(learn_rotations(sample, bits))
    coded = (classes.select("node", "vector")
             .mapInArrow(_encode(planes, key_bits, length), "node long, code binary, keys array<long>")
             .select("node", "code", F.explode("keys").alias("key"), F.lit(1).cast("long").alias("copies")))
    candidates = _dealt(coded, "key", block_rows).mapInArrow(
        _linked_rows("key", "code", *_close_codes(distance_limit(cosine, bits))),
        "node long, least long, links long")
    groups = connected_components(candidates.where("node <> least"), "node", "least")

    members = classes.select("node", "vector", "copies").join(groups, "node")
    confirmed = materialize(_dealt(members, "component", block_rows).mapInArrow(
        _linked_rows("component", "vector", lambda v: directions(matrix(v, length)),
                     lambda a, b: a @ b.T >= cosine), "node long, least long, links long"), "links")
    links = confirmed.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(confirmed.where("node <> least"), "node", "least")

    placed = (classes.join(links, "node", "left").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = placed.join(firsts, "component").select(
        F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id")
    out = (rows.join(found, rows["vector"] == found["of"], "left")
           .select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                   F.when(F.col("of").isNull(), F.col("id")).otherwise(F.col("component_id"))
                   .alias("component_id"))
           .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))
    out = materialize(out, "near_vectors")
    for stage in (classes, confirmed):
        drop_stage(stage)
    return out


def near_vector_report(spark, folder: str) -> DataFrame:
    """Links, group and survivor flag of every vector of a tables folder."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed(
        "id", "vec_id")
