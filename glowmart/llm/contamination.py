"""Benchmark text inside training documents, by a prefix-filtered containment join.

A benchmark item is a set of windows of consecutive words. A document contains a
window only if it holds the window's rarest word, so that word alone is looked up;
its position then says where the window would have to lie, and the words there are
compared one by one. Everything is a built-in SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowmart.llm.tables import stored

# Everything that parts words: ASCII apart from letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows looked up in one pass over the documents; more take further passes.
BLOCK_WINDOWS = 50_000


def padded_words(text: Column) -> Column:
    """The text's lower-cased words from index 1 on; index 0 is always the empty string."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # A break before the first word and after the last gives the array an empty string at either end.
    return F.split(F.concat(F.lit(" "), lower, F.lit(" ")), BREAKS)


def windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct word windows of all items, each with the items that have it and its rarest word.

    Columns: window (array of words), item_ids, word, offset (of that word in
    the window). Rare means found in few windows, then long.
    """
    words = items.select("item_id", padded_words(F.col("text")).alias("words")).withColumn("n", F.size("words") - 2).where("n > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("n") - size + 1))
    found = (
        words.select("item_id", "words", "n", F.explode(starts).alias("at"))
        .select(F.expr(f"slice(words, at + 1, least(n, {size}))").alias("window"), F.col("item_id").cast("string").alias("item_id"))
        .groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    placed = found.select("window", "item_ids", F.posexplode("window").alias("offset", "word"))
    rarity = placed.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    first = F.min(F.struct("uses", (-F.length("word")).alias("shortness"), "word", "offset", "item_ids"))
    return placed.join(rarity, "word").groupBy("window").agg(first.alias("rare")).select("window", "rare.item_ids", "rare.word", "rare.offset")


def find_items(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, hits (array of start and length, in words from 0) and item_ids.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item shorter
    than ``size`` words is one window. An item with a NULL item_id has hits like any
    other, but is not in item_ids. NULL and empty texts have no words and no
    hits; repeated rows are returned each; other columns are ignored.
    """
    wanted = stored(windows(items, size).withColumn("block", F.monotonically_increasing_id()), "windows")
    blocks = max(1, -(-wanted.count() // BLOCK_WINDOWS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", padded_words(F.col("text")).alias("words"))
    # The empty string at index 0 meets this row, which brings every document's word count along in the same pass.
    head = wanted.sparkSession.createDataFrame([([""], [], "", 0, 0)], wanted.schema)
    words = rows.select("row", "doc_id", "words", F.posexplode("words").alias("at", "word"))
    matches = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        part = part.unionByName(head) if block == 0 else part
        found = (
            words.join(F.broadcast(part.drop("block")), "word")  # BLOCK_WINDOWS rows on average
            .where("(word = '' AND at = 0) OR (word != '' AND at > offset AND at - offset + size(window) < size(words) "
                   "AND words[at - offset] = window[0] AND slice(words, at - offset + 1, size(window)) = window)")
            .select(
                "row", "doc_id",
                F.when(F.col("word") == "", F.size("words") - 2).cast("long").alias("n_words"),
                F.when(F.col("word") != "", F.struct((F.col("at") - F.col("offset") - 1).alias("start"), F.size("window").alias("length"))).alias("hit"),
                "item_ids",
            )
        )
        matches = found if matches is None else matches.unionByName(found)
    return matches.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("hit")).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
    ).drop("row")


def n_covered(hits: Column) -> Column:
    """Words inside at least one of the sorted ``hits``."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(seen: Column, hit: Column) -> Column:
        end = (hit["start"] + hit["length"]).cast("long")
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(seen["end"], hit["start"].cast("long")))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(end, seen["end"]).alias("end"))

    return F.aggregate(hits, zero, add, lambda seen: seen["n"])
