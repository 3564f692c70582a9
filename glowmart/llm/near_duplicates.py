"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

A document is its set of word shingles. Under each permutation the signature
keeps both the smallest and the largest hash, so it needs half as many hash
evaluations as it has values. Bands of values bring similar sets into common
buckets. From there on:

1. each set is compared with its bucket's hub (one of its sets);
2. sets that are not linked to the hub are compared with each other and with those
   hub neighbours that they could still link to. Jaccard distance obeys the triangle
   inequality, so that follows from the distances to the hub, and a big group of copies of
   one text is not expanded into pairs;
3. connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.llm.graph import connected_components
from glowmart.llm.shingles import mix, shingle_set
from glowmart.llm.tables import stored
from glowmart.operators.joins import sized_broadcast

# 40 bands of 5 values: sets of similarity 0.75 share no bucket once in 50,000 pairs.
BANDS, BAND_VALUES = 40, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
# Signatures of linked sets agree in at least this share of values, but for one pair in 100,000.
MIN_AGREEMENT = 0.6
# Sets compared at once; a larger bucket is split into blocks, and all pairs of blocks are compared.
BLOCK = 1_000
BLOCK_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_ROWS_AT_ONCE = 1 << 14  # shingles hashed at once


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest hash of a non-empty set under each permutation, side by side."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), _ROWS_AT_ONCE):
        hashed = np.multiply.outer(_FACTORS, shingles[start : start + _ROWS_AT_ONCE])
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def with_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, the set's hash as ``node``, its bucket keys and a sketch of one byte per value."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys, sketches = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), keys.append(None), sketches.append(None)
                    continue
                values = mix(signature(shingles))
                bands = values.reshape(BANDS, BAND_VALUES)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_VALUES):
                    key = mix(key + bands[:, k])
                # Summed after mixing once more, the shingles identify their set.
                nodes.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                keys.append(key.view(np.int64))
                sketches.append((values >> np.uint64(56)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "node", "keys", "sketch"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(sign, "doc_id long, n_shingles long, node long, keys array<long>, sketch binary")


def shingle_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of each of ``nodes`` (``node``, and a ``doc_id`` that has it, or NULL), and maybe of others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(0)]
            ids = [int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.select("doc_id", "text").join(sized_broadcast(nodes.select("doc_id").distinct()), "doc_id", "left_semi")
    # No join finds a NULL doc_id: texts of such rows are all read.
    texts = texts.unionByName(docs.select("doc_id", "text").where("doc_id IS NULL"))
    return texts.select("text").mapInArrow(read, "node long, shingles array<long>").dropDuplicates(["node"])


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the sizes of intersection and union of their full sets."""
    shared = F.size(F.array_intersect("sa", "sb"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
        .select(*pairs.columns, shared.cast("long").alias("shared"), (F.size("sa") + F.size("sb") - shared).cast("long").alias("all"))
    )


def _links_within(rows: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join the rows of each ``part`` as all of its links would.

    A part has one or two blocks; of two, only pairs across them are compared.
    Rows already ``linked`` to the hub start out joined. Pairs come in the order
    of their sketches' agreement, and one that is already joined through others
    is skipped, so a part yields fewer links than it has rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), key=lambda row: row[0]):
            _, nodes, linked, block, sketches, sets = zip(*group)
            found = _spanning_links(np.array(linked), np.array(block), np.frombuffer(b"".join(sketches), np.uint8).reshape(len(nodes), -1), sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array([nodes[x[k]] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    dealt = rows.select("part", "node", "linked", "block", "sketch", "shingles").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(compare, "a long, b long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The batches' rows, with the last column's lists as arrays."""
    for batch in batches:
        *plain, lists = batch.columns
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        arrays = (values[a:b].copy() for a, b in zip(offsets, offsets[1:]))
        yield from zip(*(c.to_pylist() for c in plain), arrays)


def _spanning_links(linked: np.ndarray, block: np.ndarray, sketches: np.ndarray, sets: tuple[np.ndarray, ...], percent: int) -> list[tuple[int, int]]:
    tree = np.arange(len(sets))
    if linked.any():
        tree[linked] = np.flatnonzero(linked)[0]
    across = block.min() != block.max()
    found = []
    for i in np.flatnonzero(~linked):
        agreement = (sketches == sketches[i]).mean(axis=1)
        wanted = (agreement >= MIN_AGREEMENT) & (linked | (np.arange(len(sets)) > i))
        if across:
            wanted &= block != block[i]
        others = np.flatnonzero(wanted)
        for j in others[np.argsort(-agreement[others], kind="stable")]:
            if tree[i] == tree[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                tree[tree == tree[j]] = tree[i]
                found.append((i, j))
    return found


def confirmed_links(docs: DataFrame, signed: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links ``a``, ``b`` between different sets with ``100 * shared >= percent * all``."""
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    bands = signed.where("node IS NOT NULL").select("node", F.explode("keys").alias("key"))
    hubs = bands.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("__last")).where("hub < __last").drop("__last")
    members = stored(bands.join(hubs, "key").distinct(), "buckets")
    sketches = signed.join(members.select("node").distinct(), "node", "left_semi").select("node", "sketch", F.col("n_shingles").alias("n")).dropDuplicates(["node"])
    sketches = stored(sketches, "sketches")
    sets = stored(shingle_sets(docs, nodes.join(sketches, "node", "left_semi"), shingle_words), "shingle-sets")

    # 1. Every set against the hubs of its buckets.
    to_hub = stored(similarities(members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), sets), "hub-links")
    linked = F.col("shared") * 100 >= F.col("all") * percent
    distance = 1 - F.col("shared") / F.col("all")

    # 2. What the hub leaves open. A neighbour m of hub h can link to an unlinked p only if d(m, h) >= d(p, h) - d(link).
    placed = members.join(to_hub.select(F.col("a").alias("node"), F.col("b").alias("hub"), linked.alias("linked"), distance.alias("d")), ["node", "hub"])
    nearest = placed.groupBy("key").agg(F.min(F.when(~F.col("linked"), F.col("d"))).alias("nearest"))
    reach = F.col("nearest") - (1 - percent / 100) - 1e-9
    still_open = placed.join(nearest.where("nearest IS NOT NULL"), "key").where(~F.col("linked") | (F.col("d") >= reach)).select("key", "node", "linked").join(sketches.select("node", "n"), "node")
    # Buckets of different bands often hold the same sets: one of them is enough.
    shape = still_open.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("node", "linked").cast("decimal(38,0)")).alias("content"), F.sum("n").alias("shingles")
    ).where("size > 1").groupBy("size", "content").agg(F.min("key").alias("key"), F.min("shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    rows = still_open.join(shape.select("key", blocks.alias("blocks")), "key").drop("n").join(sketches.drop("n"), "node")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.select("*", other.alias("other")).select(
        F.struct("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("part"), "node", "linked", "block", "sketch"
    )
    rows = rows.withColumn("part", F.xxhash64("part")).join(sets, "node")
    return to_hub.where(linked).select("a", "b").unionByName(_links_within(rows, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with, directly or not.

    Documents are linked when their shingle sets have ``100 * shared >= percent *
    all``. A document without words is linked with nothing. NULL doc_ids belong to
    their group but never name it, unless it has no other; repeated rows are
    returned each. Other columns are ignored.
    """
    signed = stored(with_signatures(docs, shingle_words), "signatures")
    roots = connected_components(confirmed_links(docs, signed, percent, shingle_words))
    firsts = signed.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"))
    rooted = stored(firsts.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")), "roots")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
    return (
        signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
    )
