"""Language identification with one bitmask of languages per n-gram.

Each language has a Bloom filter of its frequent n-grams. The filters are
stored bit-sliced: slot ``i`` of one integer array holds bit ``i`` of every
language's filter, so ANDing the slots of an n-gram's hashes returns all
languages that contain it at once. A text's language is the one with the
largest share of its n-grams, after taking off the share that the language's
filter would accept by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
GRAM_BYTES = 4
_LETTER = re.compile(r"[^\W\d_]")
_MASK = np.uint64((1 << (8 * GRAM_BYTES)) - 1)
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_WORD = 64  # languages that share one bitmask
_PART = 1 << 20  # bytes of a text looked up at once


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters of any number of languages.

    Bit ``b`` of ``slots[w][i]`` belongs to ``languages[64 * w + b]``.
    """

    languages: tuple[str, ...]
    slots: tuple[np.ndarray, ...]
    false_positive: np.ndarray

    def shares(self, text: str) -> np.ndarray:
        """Per language, the corrected share of the text's n-grams that it contains."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in _grams(text):
            hits += [np.count_nonzero(masks & bit) for masks, bits in self._lookup(grams) for bit in bits]
            total += len(grams)
        if not total:
            return hits
        return np.clip((hits / total - self.false_positive) / (1 - self.false_positive), 0, 1)

    def _lookup(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per group of languages, the bitmask of every n-gram and the bits of the languages."""
        for word, slots in enumerate(self.slots):
            found = slots[_slot(grams, 0, len(slots))]
            for k in range(1, len(_MIX)):
                found &= slots[_slot(grams, k, len(slots))]
            n = min(_WORD, len(self.languages) - _WORD * word)
            yield found, slots.dtype.type(1) << np.arange(n, dtype=slots.dtype)


def _slot(grams: np.ndarray, k: int, slots: int) -> np.ndarray:
    return (grams * np.uint64(_MIX[k])) >> np.uint64(64 - (slots.bit_length() - 1))


def _grams(text: str) -> Iterator[np.ndarray]:
    """The lower-cased text's overlapping byte n-grams as integers, part by part."""
    data = f" {text.lower()} ".encode("utf-8", "replace")
    for start in range(0, max(1, len(data) - GRAM_BYTES + 1), _PART):
        part = np.frombuffer(data[start : start + _PART + GRAM_BYTES - 1] + bytes(8 - GRAM_BYTES), np.uint8)
        if len(part) >= 8:
            yield np.ndarray((len(part) - 7,), "<u8", part, strides=(1,)) & _MASK


def fit(labelled: DataFrame, min_share: float = 1e-5, relative: float = 0.3, slot_bits: int = 20) -> LanguageFilters:
    """Filters learned from ``labelled`` (``text``, ``lang``); rows with a NULL in either are left out.

    A language's filter takes the n-grams that make up at least ``min_share``
    of its own n-grams, which bounds it to ``1 / min_share`` entries, and that
    are at least ``relative`` times as frequent there as in any other language
    (texts quote other languages).
    """
    schema = "lang string, gram long, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).extend(_grams(text))
            for lang, grams in by_lang.items():
                values, n = np.unique(np.concatenate(grams or [np.zeros(0, np.uint64)]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"],
                )

    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("n").alias("total")))  # a row per language
    shares = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    found = shares.where(F.col("share") >= min_share).toPandas()

    languages = tuple(sorted(found["lang"].unique()))
    best = found.groupby("gram")["share"].transform("max")
    found = found[found["share"] >= relative * best]
    widest = min(_WORD, len(languages))
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.dtype(t).itemsize * 8 >= widest)
    words = tuple(np.zeros(1 << slot_bits, kind) for _ in range(0, len(languages), _WORD))
    chance = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        slots, bit = words[i // _WORD], i % _WORD
        grams = found.loc[found["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        for k in range(len(_MIX)):
            slots[_slot(grams, k, len(slots))] |= kind(1 << bit)
        chance[i] = np.mean((slots >> kind(bit)) & kind(1)) ** len(_MIX)
    return LanguageFilters(languages, words, chance)


def with_language(docs: DataFrame, filters: LanguageFilters, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` (string) and ``score`` (double, 0 to 1).

    ``carry`` names the columns to keep (all by default); columns that are
    already called lang_pred or score are replaced. A NULL text, or one without
    a letter, gets ``und`` and 0. Of languages with equal shares the first by
    name wins; repeated rows get equal results.
    """
    keep = [c for c in (docs.columns if carry is None else carry) if c not in ("lang_pred", "score")]
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(len(keep)):
                lang, score = UNDETERMINED, 0.0
                string = value.as_py()
                if model.languages and string and _LETTER.search(string):
                    shares = model.shares(string)
                    best = int(np.argmax(shares))
                    lang, score = model.languages[best], float(shares[best])
                langs.append(lang)
                scores.append(score)
            columns = [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "lang_pred", "score"])

    return source.mapInArrow(predict, schema)
