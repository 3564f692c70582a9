"""Packing documents into sequences of a fixed number of tokens.

Documents become runs of token ids; only those longer than a sequence are cut,
so that all but their first piece fill a sequence. What is left to solve is how
pieces of 1 to ``capacity`` tokens share sequences, and that depends only on how
many pieces there are of each length. Spark counts them, the driver plans over
that histogram (at most ``capacity`` rows, whatever the corpus size), and Spark
hands each piece its place by its rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowmart.llm.tables import stored

# How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's one special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
# White space that long makes the pattern's look-ahead give up, so it is encoded without the pattern.
# Python's \s has four control characters that the pattern's has not.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
# Pieces of one length are numbered in this many independent groups.
RANK_GROUPS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def load_encodings(vocabulary: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """Tokenizers of a vocabulary with one base64 token and its rank per line: one for any text, one for white space alone."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    text, space = (
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("text", SPLIT_PATTERN), ("space", r"\s+"))
    )
    return text, space


def encode(text: str, vocabulary: bytes) -> list[int]:
    """The ids of a whole text of any length. The end-of-text token's name stands for that token."""
    encoding, spaces = load_encodings(vocabulary)
    ids: list[int] = []
    for i, part in enumerate(text.split(END_OF_TEXT)):
        if i:
            ids.append(encoding.n_vocab)
        start = 0
        for run in LONG_SPACE.finditer(part):
            # The last character of white space belongs to the word after it.
            end = run.end() - (run.end() < len(part))
            ids += encoding.encode_ordinary(part[start : run.start()])
            ids += spaces.encode_ordinary(part[run.start() : end])
            start = end
        ids += encoding.encode_ordinary(part[start:])
    return ids


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: as few as possible, all but the first full."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_ids])]


def tokenize(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and the CRC-32 of its ids.

    A document's ids are those of its whole text followed by ``end_id``; a NULL
    or empty text has ``end_id`` alone. The checksum covers the ids as
    little-endian unsigned 32-bit integers. Repeated rows are packed each. The
    vocabulary ``rank_file`` is read once and sent along with the job.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or "", vocabulary.value), end_id], "<u4")
                rows += [(doc_id, i, a, n, zlib.crc32(ids[a : a + n])) for i, (a, n) in enumerate(cut(len(ids), capacity))]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pieces, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in rows ``(length, first_rank, last_rank, sequence, offset)``.

    The pieces of that length whose ranks lie in the row's range go to
    ``sequence`` and the ones after it, one each, at ``offset``.

    Pieces above a third of the capacity fit at most twice in a sequence: from
    the longest down, each takes the longest partner that still fits. Smaller
    pieces, again from the longest, go where they leave the least room. Whole
    groups of equal sequences are filled at once, so the work depends on the
    number of different lengths, not of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    next_rank = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int]] = []
    open_groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)
    sequences = 0

    def place(length: int, n: int, sequence: int, room: int) -> None:
        rank = next_rank[length]
        rows.append((length, rank, rank + n - 1, sequence, capacity - room))
        next_rank[length] += n
        left[length] -= n
        if room > length:
            open_groups.setdefault(room - length, []).append((sequence, n))

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if left[n] - (n == length) > 0 and n + length <= capacity), None)
            n = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            first, sequences = sequences, sequences + n
            place(length, n, first, capacity)
            if partner is not None:
                open_groups[capacity - length].pop()
                place(partner, n, first, capacity - length)

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            room = min((r for r, groups in open_groups.items() if groups and r >= length), default=None)
            if room is None:
                # New sequences take as many pieces of this length as fit.
                n = -(-left[length] // (capacity // length))
                open_groups.setdefault(capacity, []).append((sequences, n))
                sequences += n
                continue
            first, n = open_groups[room].pop()
            if n > left[length]:
                open_groups[room].append((first + left[length], n - left[length]))
                n = left[length]
            place(length, n, first, room)
    return rows


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); its columns
    are kept. Pieces that fill a sequence need no partner: they are numbered where
    they are, after all shared sequences, and not shuffled.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")), "pieces")
    partial = pieces.where(F.col("length") < capacity)
    sizes = partial.groupBy("length", "__group").count().collect()  # at most capacity * RANK_GROUPS rows
    counts: dict[int, int] = {}
    firsts = []
    for row in sorted(sizes):
        firsts.append((row["length"], row["__group"], counts.get(row["length"], 0)))
        counts[row["length"]] = counts.get(row["length"], 0) + row["count"]
    places = plan(counts, capacity)
    shared = max((sequence + last - first + 1 for _, first, last, sequence, _ in places), default=0)

    within = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    first = F.broadcast(spark.createDataFrame(firsts, "length long, __group int, __first long"))
    spans = F.broadcast(spark.createDataFrame(places, "__length long, __from long, __to long, __sequence long, offset long"))
    ranked = (
        partial.withColumn("__row", F.row_number().over(within))
        .join(first, ["length", "__group"])
        .withColumn("__rank", F.col("__first") + F.col("__row") - 1)
    )
    placed = ranked.join(spans, (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("__from"), F.col("__to")))
    kept = [c for c in pieces.columns if c != "__group"]
    full = pieces.where(F.col("length") == capacity).select(
        *kept, (F.lit(shared) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.select(*kept, (F.col("__sequence") + F.col("__rank") - F.col("__from")).alias("sequence_id"), "offset").unionByName(full)
