"""Passages that already occurred earlier in the corpus, found by names of sampled positions.

Every string of 8, 16, 32, ... bytes gets a name, made from the names of its two
halves, so equal strings have equal names. Ranking all byte positions by the names
of ever longer strings would sort the whole corpus once per length. Instead, only
sampled positions are ranked: of the 32-byte strings inside a passage of the wanted
length, the one with the smallest name stands for it. Equal passages have it at the
same place, so a passage can repeat only where its sample does. Then

1. samples whose 32-byte name occurs in one document only are unique and drop out;
2. the rest is ranked by the name of everything around them that a passage through
   the sample can touch: all but the first document of equal rank are copies there;
3. where one sample has several such surroundings, its passages are ranked in blocks of
   neighbours: first by the 64 bytes that a block shares, then, where the surroundings
   of those still differ, in smaller blocks that share more, down to single passages.

Names have 64 bits; all comparisons are between documents, and repeats inside one
document are found in place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowmart.llm.tables import Scratch

# Lengths of the strings that are ranked on the way to whole passages.
SAMPLE_BYTES, RESAMPLE_BYTES = 32, 64
# Bits of the filter that says which sampled names may occur in several documents: 16 MB at any corpus size.
FILTER_BITS = 27
# Names are ranked in up to so many parts, one after the other, each of so many rows or more: the shuffle
# files of one part are gone before the next one starts.
NAME_PARTS, PART_ROWS = 4, 3_000_000
# A name is crowded when it has more than so many samples, and more than one in so many of all.
CROWD_ROWS, CROWD_SHARE = 2_000, 10_000
_CHUNK = 1 << 15
# Texts are gone through together up to about so many bytes.
_TOGETHER = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_FIRST = -(1 << 63)
# What is ranked; ``known`` copies repeat from a document that was at hand.
_FOUND_TYPES = "row long, rank long, name long, around long, low int, high int, known boolean"
_FOUND = [field.split()[0] for field in _FOUND_TYPES.split(", ")]


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their first and last part."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` bytes (8 or more) from each position on, by doubling from 8."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    found, size = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)) * np.uint64(0xA0761D6478BD642F), 8
    while size < length:
        step = min(size, length - size)  # the last two parts may overlap
        found, size = _joined(found[:-step], found[step:]), size + step
    return found


def _longer(name: np.ndarray, at: np.ndarray, size: int, length: int) -> np.ndarray:
    """Names of the ``length`` bytes from ``at`` on, made from the names of ``size`` bytes at every position."""
    total = name[at]
    for k in (*range(size, length - size, size), *([length - size] if length > size else [])):
        total = _joined(total, name[at + k])
    return total


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    size = 1
    while size < width:
        step = min(size, width - size)
        keys, size = np.minimum(keys[:-step], keys[step:]), size + step
    return keys


def _places(name: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest (if equal, the first) of each ``width`` neighbouring names is."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(name) - width + 1, 1 << 19):
        part = name[start : start + (1 << 19) + width - 1]
        keys = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        found.append((_smallest(keys, width) & _PLACE).astype(np.int64) + start)
    return np.concatenate(found)


def _around(name: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, length: int) -> np.ndarray:
    """Names of the stretches from ``low`` to before ``high`` around samples ``at``; each is under two passages long."""
    ends = _joined(_longer(name, low, size, length), _longer(name, high - length, size, length))
    return _joined(ends, ((at - low) * 4096 + high - at).astype(np.uint64))


def samples(data: np.ndarray, offsets: np.ndarray, length: int, surroundings: bool = False) -> tuple[np.ndarray, ...]:
    """Sampled positions in texts that lie end to end: position, text, name and, if wanted, name of the ``surroundings``.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Every passage of ``length``
    bytes inside a text holds a sample, placed by the passage's bytes alone.
    """
    width = length - SAMPLE_BYTES + 1
    out = []
    for start in range(int(offsets[0]), int(offsets[-1]) - length + 1, _CHUNK):
        first = max(int(offsets[0]), start - width)
        name = names(data[first : min(int(offsets[-1]), start + _CHUNK + 2 * length)], SAMPLE_BYTES)
        at = _places(name[start - first :], width)[:_CHUNK] + start - first
        # Passages that would run into the next text do not count.
        ends = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, start + len(at) + length, "right")]
        crossing = (ends[:, None] - start - np.arange(1, length)).ravel()
        inside = np.ones(len(at), bool)
        inside[crossing[(crossing >= 0) & (crossing < len(at))]] = False
        at = at[inside]
        at = at[np.diff(at, prepend=-1) > 0]  # neighbouring passages often share their sample
        text = np.searchsorted(offsets, at + first, "right") - 1
        found = [at + first, text, name[at]]
        if surroundings:
            low = np.maximum(offsets[text] - first, at - width + 1)
            high = np.minimum(offsets[text + 1] - first, at + length)
            found.append(_around(name, at, low, high, SAMPLE_BYTES, length))
        out.append(found)
    if not out:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64)[: 3 + surroundings])
    position, *others = map(np.concatenate, zip(*out))
    position, once = np.unique(position, return_index=True)
    return position, *(x[once] for x in others)


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary column's bytes and the offsets of its values in them."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _lists(column: pa.Array) -> tuple[np.ndarray, ...]:
    """A list column's offsets and the values in the lists, one array per field; NULL lists are empty."""
    values = column.values
    fields = [values.field(k) for k in range(values.type.num_fields)] if pa.types.is_struct(values.type) else [values]
    return column.offsets.to_numpy(), *(f.to_numpy(zero_copy_only=False) for f in fields)


def _known_copies(around: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which samples have the same surroundings as one of an earlier document among them."""
    order = np.lexsort((rank, around))
    begins = np.diff(around[order], prepend=~around[order[:1]]) != 0
    known = np.zeros(len(around), bool)
    known[order] = rank[order] > rank[order][begins][np.cumsum(begins) - 1]
    return known


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the stretches from ``low`` to before ``high``."""
    depth = np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def _filter_of(hashes: DataFrame, column: str) -> np.ndarray:
    """A filter with a bit per slot of 64-bit hashes, set where ``column`` has one."""
    slot = f"shiftrightunsigned({column}, {64 - FILTER_BITS})"
    words = hashes.groupBy(F.expr(f"shiftright({slot}, 6)").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST({slot} & 63 AS INT)))").alias("bits"))
    words = words.toArrow()  # 2 ** (FILTER_BITS - 6) rows at most
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _shared_names(found: DataFrame, scratch: Scratch) -> np.ndarray:
    """A filter of the names in ``found`` (name, rank) that occur in several documents."""
    shared = found.groupBy("name").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    bits = _filter_of(scratch.stored(shared.select("name"), "shared-names"), "name")
    scratch.release("shared-names")
    return bits


def _may_be_in(bits: np.ndarray, name: np.ndarray) -> np.ndarray:
    slot = (name >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1


def _beside(rows: DataFrame, marks: DataFrame, bits, key: str = "row", keep: bool = False) -> DataFrame:
    """``rows`` joined with the ``marks`` of their ``key``; those that the filter ``bits`` rules out are left out first.

    With ``keep``, a row that passes the filter stays even without marks.
    """
    place = rows.columns.index(key)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.filter(pa.array(_may_be_in(bits.value, batch.column(place).to_numpy().view(np.uint64))))
            if len(found):
                yield found

    return rows.mapInArrow(marked, rows.schema).join(marks.hint("shuffle_hash"), key, "left" if keep else "inner")


def _sampled(rows: DataFrame, length: int, share, scratch: Scratch) -> DataFrame:
    """Samples that occur in several documents, with the reach of the passages through them; ``share`` broadcasts."""
    width = length - SAMPLE_BYTES + 1

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, text, name = samples(*_texts(batch.column(1)), length)
            yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), pa.array(batch.column(0).to_numpy()[text])], ["name", "rank"])

    bits = _shared_names(rows.select("rank", "bytes").mapInArrow(emit, "name long, rank long"), scratch)
    shared = share(bits)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _texts(batch.column(2))
            found = samples(data, offsets, length, surroundings=True)
            keep = _may_be_in(shared.value, found[2])
            position, text, name, around = (x[keep] for x in found)
            start, end = offsets[text], offsets[text + 1]
            rank = batch.column(1).to_numpy()[text]
            columns = [
                batch.column(0).to_numpy()[text], rank, name.view(np.int64), around.view(np.int64),
                (np.maximum(0, position - width + 1 - start)).astype(np.int32), (np.minimum(end, position + length) - start).astype(np.int32),
                _known_copies(around, rank),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FOUND)

    return rows.select("row", "rank", "bytes").mapInArrow(again, _FOUND_TYPES)


def _blocks(name: np.ndarray, place: np.ndarray, start: np.ndarray, limits: np.ndarray, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of up to ``size`` neighbouring passages, aligned to their samples, that hold the passages from ``start`` on.

    ``name`` has the names of 64 bytes at every position, ``place`` the sample of
    each passage, and text ``i`` lies between ``limits[i]`` and ``limits[i + 1]``.
    Returns which block each passage is in; and per block its text, the name of the
    bytes that all its passages share, that of all bytes around them, and where
    those start and end.
    """
    shared = place[start] - (place[start] - start) // size * size
    begins = np.diff(shared, prepend=-1) != 0
    at = shared[begins]
    text = np.searchsorted(limits, at, "right") - 1
    low, high = np.maximum(limits[text], at - size + 1), np.minimum(limits[text + 1], at + length)
    around = _around(name, at, low, high, RESAMPLE_BYTES, length)
    return np.cumsum(begins) - 1, text, _longer(name, at, RESAMPLE_BYTES, length - size + 1), around, low, high


def _near(start: np.ndarray, limits: np.ndarray, size: int, before: int, after: int) -> np.ndarray:
    """Which of ``size`` places are up to ``before`` places before or ``after`` behind one of ``start``, in the same text."""
    gaps = np.flatnonzero(np.diff(start) > 1)
    first, last = start[np.append(0, gaps + 1)], start[np.append(gaps, len(start) - 1)]
    text = np.searchsorted(limits, first, "right") - 1
    return _covered(np.maximum(limits[text], first - before), np.minimum(limits[text + 1], last + after), size)


def _open_blocks(texts: DataFrame, length: int, size: int, larger: int = 0, bits=None) -> DataFrame:
    """Blocks of ``size`` passages inside the ``marks`` of each text that may repeat; known copies are left out.

    With ``bits``, a filter of blocks of ``larger`` size (name of the surroundings XOR row), only those inside them.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, offsets = _texts(batch.column(2))
            edges, *marks = _lists(batch.column(3))
            cuts = np.searchsorted(offsets[:-1], np.arange(offsets[0], offsets[-1], _TOGETHER))
            cuts = np.unique(np.append(cuts, len(rows)))
            for i, j in zip(cuts[:-1], cuts[1:]):
                limits = offsets[i : j + 1] - offsets[i]
                together = data[offsets[i] : offsets[j]]
                low, high, copy = (m[edges[i] : edges[j]] for m in marks)
                shift = np.repeat(limits[:-1], np.diff(edges[i : j + 1]))
                first, last = low + shift, high + shift - length + 1
                # A passage starts in a stretch and ends there too. One inside a copied stretch is known to repeat.
                start = np.flatnonzero(_covered(first[~copy], last[~copy], len(together)) & ~_covered(first[copy], last[copy], len(together)))
                if not len(start):
                    continue
                # The rest of the texts needs no names. Places count what is near until the blocks are known.
                near = _near(start, limits, len(together), max(size, larger), 2 * length)
                before = np.append(0, np.cumsum(near))
                start, limits, origin = before[start], before[limits], np.flatnonzero(near)
                starts = offsets[i : j + 1] - offsets[i]
                name = names(together[near], RESAMPLE_BYTES)
                place = _places(name, length - RESAMPLE_BYTES + 1)
                if bits is not None:
                    block, text, _, around, *_ = _blocks(name, place, start, limits, larger, length)
                    start = start[_may_be_in(bits.value, around ^ rows[i:j][text].view(np.uint64))[block]]
                _, text, shared, around, begin, end = _blocks(name, place, start, limits, size, length)
                rank = ranks[i:j][text]
                columns = [
                    rows[i:j][text], rank, shared.view(np.int64), around.view(np.int64),
                    (origin[begin] - starts[text]).astype(np.int32), (origin[end - 1] + 1 - starts[text]).astype(np.int32), _known_copies(around, rank),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _FOUND)

    return texts.select("row", "rank", "bytes", "marks").mapInArrow(emit, _FOUND_TYPES)


def _crowded(found: DataFrame, total: int) -> list[int]:
    """Names that many of the ``total`` samples have, ``CROWD_SHARE`` at most or so; judged by the samples of one document in 64."""
    rows = found.where("NOT known AND pmod(row, 64) = 0").groupBy("name").count()
    return [r["name"] for r in rows.where(F.col("count") * 64 > max(CROWD_ROWS, total // CROWD_SHARE)).collect()]


def _ranked(found: DataFrame, crowded: list[int] = ()) -> DataFrame:
    """Samples with the ``first`` document that has the same surroundings, if it is another or if the sample has several surroundings.

    Both are read off one sort by name. So that no task gets all samples of a passage that is everywhere, known copies
    are not ranked, and ``crowded`` names are dealt out by surroundings and taken to have several; looking closer is harmless.
    """
    open_ones, key = found.where("NOT known"), ["name"]
    if crowded:
        open_ones, key = open_ones.withColumn("apart", F.when(F.col("name").isin(crowded), F.col("around"))), ["name", "apart"]
    whole = Window.partitionBy(*key).orderBy("around").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    several = F.first("around").over(whole) < F.last("around").over(whole)
    open_ones = open_ones.withColumn("several", several | F.col("apart").isNotNull() if crowded else several)
    first = F.min("rank").over(Window.partitionBy(*key, "around"))
    ranked = open_ones.withColumn("first", first).where("rank > first OR several").drop("several", "apart")
    return ranked.unionByName(found.where("known").withColumn("first", F.lit(_FIRST)))


def _ranked_by_part(found: DataFrame, columns: list, label: str, scratch: Scratch) -> DataFrame:
    """The ``columns`` of all ranked samples of a stored table, stored; a part of the names at a time, which are ranked independently."""
    total = found.count()
    parts, crowded = min(NAME_PARTS, 1 + total // PART_ROWS), _crowded(found, total)
    ranked = []
    for part in range(parts):
        ranked.append(scratch.stored(_ranked(found.where(F.pmod("name", F.lit(parts)) == part), crowded).select(*columns), label))
        scratch.release()
    return reduce(DataFrame.union, ranked)


def repeated_passages(rows: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """What repeats from earlier documents, per ``row`` that has any.

    ``rows`` has row (a hash of the document), rank (which document comes first)
    and bytes. Returns marks and more, two arrays of (start, end) of copied stretches.
    Of what it stores in ``scratch``, only the result is left.
    """
    filters = []

    def share(bits: np.ndarray):
        filters.append(rows.sparkSession.sparkContext.broadcast(bits))
        return filters[-1]

    copy = F.expr("rank > first").alias("copy")
    samples_found = scratch.stored(_sampled(rows, length, share, scratch), "samples")
    ranked = _ranked_by_part(samples_found, ["row", F.col("low").alias("start"), F.col("high").alias("end"), copy], "ranked-samples", scratch)
    scratch.release("samples")
    marks = scratch.stored(ranked.groupBy("row").agg(F.collect_set(F.struct("start", "end", "copy")).alias("marks")), "marks")
    scratch.release("ranked-samples")
    edges = marks.where(F.exists("marks", lambda m: ~m["copy"]))
    texts = scratch.stored(_beside(rows, edges, share(_filter_of(edges, "row"))), "marked-texts")
    scratch.release()

    width = length - RESAMPLE_BYTES + 1
    copies, larger, bits = [], 0, None
    for size in sorted({width, math.isqrt(width), 1}, reverse=True):
        blocks = scratch.stored(_open_blocks(texts, length, size, larger, bits), "blocks")
        blocks = _ranked_by_part(blocks, ["row", "around", "low", "high", copy], "ranked-blocks", scratch)
        scratch.release("blocks")
        copies.append(blocks.where("copy").select("row", F.struct(F.col("low").alias("start"), F.col("high").alias("end")).alias("mark")))
        if size > 1:
            differing = blocks.where("NOT copy").select(F.col("around").bitwiseXOR(F.col("row")).alias("block"))
            larger, bits = size, share(_filter_of(differing, "block"))
    for used in filters:  # everything that reads them is stored by now
        used.unpersist()
    scratch.release("marked-texts")
    more = reduce(DataFrame.union, copies).groupBy("row").agg(F.collect_set("mark").alias("more"))
    known = marks.select("row", F.transform(F.filter("marks", lambda m: m["copy"]), lambda m: F.struct(m["start"], m["end"])).alias("marks"))
    repeats = scratch.stored(known.where(F.size("marks") > 0).join(more, "row", "full"), "repeats")
    scratch.release("marks", "ranked-blocks")
    return repeats


def without_repeats(docs: DataFrame, length: int = 100, carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``kept`` (binary), n_bytes, n_removed and n_spans.

    A byte of ``text`` is removed when a string of ``length`` bytes around it
    also starts earlier: in a document with a smaller doc_id, or before in the
    same one. ``kept`` is what remains, n_spans the number of removed runs. A
    NULL text counts as empty, a NULL doc_id as the smallest; rows with equal
    doc_ids are not earlier than each other, so repeated rows get equal results.
    ``carry`` names the columns to keep (all by default); columns that share an
    added name are replaced. ``length`` is at least 64.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    keep = [c for c in (docs.columns if carry is None else carry) if c not in added]
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    source = docs.select(
        F.struct(*keep).alias("carried"), F.xxhash64("doc_id", "text").alias("row"), rank.alias("rank"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"),
    )
    marks = repeated_passages(source.select("row", "rank", "bytes"), length, Scratch(docs.sparkSession))
    bits = docs.sparkSession.sparkContext.broadcast(_filter_of(marks, "row"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _texts(batch.column(1))
            _, text, name = samples(data, offsets, length)
            # A passage that repeats inside its document has a sample that does.
            order = np.lexsort((name, text))
            same = (np.diff(text[order]) == 0) & (name[order][1:] == name[order][:-1])
            repeating = set(text[order][1:][same].tolist())
            out = []
            copied = [_lists(batch.column(k)) for k in (2, 3)]
            for i in range(len(batch)):
                own = data[offsets[i] : offsets[i + 1]]
                begins, ends = ([c[k][c[0][i] : c[0][i + 1]] for c in copied] for k in (1, 2))
                if i in repeating:
                    found = names(own, length)
                    by_name = np.argsort(found, kind="stable")
                    again = by_name[1:][found[by_name][1:] == found[by_name][:-1]]
                    begins, ends = [*begins, again], [*ends, again + length]
                begins, ends = np.concatenate(begins).astype(np.int64), np.concatenate(ends).astype(np.int64)
                if not len(begins):
                    out.append((own.tobytes(), len(own), 0, 0))
                    continue
                gone = _covered(begins, ends, len(own))
                out.append((own[~gone].tobytes(), len(own), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 4, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["carried", *added])

    fields = [source.schema["carried"], T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in added[1:])]

    def cut_unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (b.filter(pa.array(~_may_be_in(bits.value, b.column(4).to_numpy().view(np.uint64)))) for b in batches)
        yield from cut(b for b in rest if len(b))

    columns, no_marks = ["carried", "bytes", "marks", "more"], {c: F.lit(None).cast(marks.schema[c].dataType) for c in ("marks", "more")}
    marked = _beside(source, marks, bits, keep=True).select(*columns).mapInArrow(cut, T.StructType(fields))
    unmarked = source.withColumns(no_marks).select(*columns, "row").mapInArrow(cut_unmarked, T.StructType(fields))
    return marked.unionByName(unmarked).select("carried.*", *added)

