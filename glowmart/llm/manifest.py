"""A manifest of a dataset as a hash tree, with a proof for every row.

Rows are the leaves of one tree per group, ordered within it; the groups' roots
are the leaves of a tree above. Every ``FANOUT`` neighbouring nodes are hashed
into one until a single node is left. A row's proof holds, level by level, the
digests beside it, so that anyone can recompute the root from the row alone.

Leaves are dealt out in aligned blocks, each hashed up to its own root in one
task. Then a butterfly exchange gives every block the digests above it: in round
r, blocks whose numbers differ only in digit r (to the base ``FANOUT``) meet,
swap the roots of their subtrees and all hash the common parent themselves. No
block waits for a result to come back down, and no more than ``FANOUT`` of them ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from glowmart.llm.tables import stored
from glowmart.operators.joins import sized_broadcast

# Children per node, and levels of the tree inside a block.
FANOUT = 16
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS

STEP = "struct<place: int, siblings: array<string>>"


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in a form that can't be confused: length, colon and text of each, or ``-`` for NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(nodes: Column) -> Column:
    """The parent of an array of digests."""
    return F.sha2(F.concat_ws("", nodes), 256)


def _step(run: Column, place: Column) -> Column:
    """One level of a proof: the place of a node in its run, and the others of that run."""
    place = place.cast("int")
    return F.struct(place.alias("place"), F.concat(F.slice(run, 1, place), F.slice(run, place + 2, FANOUT)).alias("siblings"))


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def parent(node: Column, step: Column) -> Column:
        place = step["place"]
        return _digest(F.concat(F.slice(step["siblings"], 1, place), F.array(node), F.slice(step["siblings"], place + 1, FANOUT)))

    return F.aggregate(proof, leaf, parent)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (key, leaf, row, ...) with ``at``, their place within their key, and ``total``, the key's number of rows.

    Rows are sorted over all tasks; only a count per key and task is gathered.
    """
    order = ["key", "place", "leaf"]
    # Choosing the ranges reads the rows once more: from a table, not by hashing every record again.
    placed = stored(rows, "manifest-rows").repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("id", F.monotonically_increasing_id()), "manifest-leaves").withColumn("task", F.shiftright("id", 33))
    counts = placed.groupBy("key", "task").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = W.partitionBy("key").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(
        "key", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(W.partitionBy("key")).alias("total"),
    )
    return placed.join(sized_broadcast(offsets), ["key", "task"]).withColumn("at", F.col("id") + F.col("shift")).drop("id", "task", "shift", "place")


def _blocks(rows: DataFrame) -> DataFrame:
    """Numbered rows gathered into aligned blocks: ``runs`` has the nodes of every level in runs of one parent's children."""
    member = F.struct("at", "leaf", "row")
    blocks = rows.groupBy("key", (F.col("at") / BLOCK).cast("long").alias("block"), "total").agg(F.array_sort(F.collect_list(member)).alias("members"))
    # A tree that fits in one block ends as soon as a single node is left.
    levels = F.lit(BLOCK_LEVELS)
    for level in reversed(range(BLOCK_LEVELS)):
        levels = F.when(F.col("total") <= FANOUT**level, level).otherwise(levels)
    blocks = blocks.withColumn("levels", levels).withColumn("nodes", F.transform("members", lambda m: m["leaf"]))
    for level in range(BLOCK_LEVELS):
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("nodes") - 1) / FANOUT).cast("int")), lambda i: F.slice("nodes", i * FANOUT + 1, FANOUT))
        blocks = blocks.withColumn(f"runs{level}", runs)
        blocks = blocks.withColumn("nodes", F.when(F.col("levels") > level, F.transform(f"runs{level}", _digest)).otherwise(F.col("nodes")))
    return stored(blocks.withColumn("root", F.get("nodes", F.lit(0))).drop("nodes"), "manifest-blocks")


def _exchange(tops: DataFrame, width: int) -> DataFrame:
    """One round: blocks that hold neighbouring subtrees of ``width`` blocks swap roots and hash the parent.

    A key's last subtree may have fewer blocks; each then stands in for several.
    """
    block = F.col("block")
    subtree = F.floor(block / width)
    partner = block % width
    present = F.least(F.lit(width), F.col("blocks") - subtree * width)
    rows = tops.withColumns({
        "place": (subtree % FANOUT).cast("int"), "parent": F.floor(subtree / FANOUT),
        "partner": F.explode(F.sequence(partner, F.lit(width - 1).cast("long"), present)),
    })
    own = F.col("partner") == partner
    rows = rows.withColumns({"own": own, "proof": F.when(own, F.col("proof"))})
    met = W.partitionBy("key", "parent", "partner")
    rows = rows.withColumn("met", F.array_sort(F.collect_list(F.struct("place", "root")).over(met))).where("own")
    rows = rows.withColumn("run", F.transform("met", lambda m: m["root"]))
    return rows.select("key", "block", "blocks", _digest(F.col("run")).alias("root"), F.concat("proof", F.array(_step(F.col("run"), F.col("place")))).alias("proof"))


def _tops(blocks: DataFrame) -> DataFrame:
    """Every block's key, number, the key's root and the proof from the block's root to it."""
    count = F.ceil(F.col("total") / BLOCK).alias("blocks")
    tops = blocks.select("key", "block", count, "root", F.array().cast(f"array<{STEP}>").alias("proof"))
    most = tops.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        busy = F.col("blocks") > width
        tops = stored(tops.where(~busy).unionByName(_exchange(tops.where(busy), width)), "manifest-round")
        width *= FANOUT
    return tops


def _with_block_proofs(blocks: DataFrame, tops: DataFrame) -> DataFrame:
    """The rows of all blocks, each with its whole ``proof`` and the other columns of ``tops``."""
    extra = [c for c in tops.columns if c not in ("key", "block", "blocks", "root", "proof")]
    joined = blocks.drop("root").join(tops.drop("blocks").withColumnRenamed("proof", "above"), ["key", "block"])

    def proved(member: Column, at: Column) -> Column:
        steps = [
            F.when(F.col("levels") > level, _step(F.get(f"runs{level}", F.floor(at / FANOUT ** (level + 1)).cast("int")), F.floor(at / FANOUT**level) % FANOUT))
            for level in range(BLOCK_LEVELS)
        ]
        proof = F.concat(F.array_compact(F.array(*steps)), F.col("above"))
        return F.struct(member["row"].alias("row"), F.col("key"), F.col("root"), proof.alias("proof"), *extra)

    return joined.select(F.inline(F.transform("members", proved)))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` (of everything) and ``proof`` (from ``leaf`` to ``root``).

    Groups are trees of their own, ordered by the column ``group`` with NULL first; within a group, rows
    ascend by ``order``, NULL first, and rows that are equal in it by their digest, so
    repeated rows take neighbouring places. Columns of ``rows`` that have one of the
    three names are replaced. Without rows there is no root and no result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A key that orders like the group, but in which NULL equals NULL.
    key = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    blocks = _blocks(_numbered(rows.select(key.alias("key"), F.col(order).alias("place"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row"))))
    tops = _tops(blocks)

    groups = tops.where("block = 0").select(F.lit("").alias("key"), F.col("key").alias("place"), F.col("root").alias("leaf"), F.col("key").alias("row"))
    above = _blocks(_numbered(groups))
    above = _with_block_proofs(above, _tops(above)).select(F.col("row").alias("key"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    tops = tops.join(sized_broadcast(stored(above, "manifest-groups")), "key").withColumn("proof", F.concat("proof", "rest")).drop("rest")
    proved = _with_block_proofs(blocks, tops)
    return proved.select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), "proof")
