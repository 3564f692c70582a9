"""Toxicity scores from a weighted grammar over clauses.

Small finite-state transducers read a clause word by word: one finds an insult
or a threat, one whether the clause names its target ("you"), one whether a
negation precedes the insult, and one whether the clause reports what somebody
else said. Each matched clause ends in one state, such as *insult with target*
or *reported insult*. A text's score is a logistic function of how often each
state was reached, so an insult that is denied or quoted can count for less
than one thrown at the reader. Which words insult, and the weight of each state,
are learned from labelled texts; the other word classes are the lists below.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word classes of the grammar, for English, German, French and Spanish.
THREATS = "kill hurt destroy beat töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours du dich dir dein tu toi ton ta vous tú tu ti usted".split()
NEGATIONS = "not never isn't aren't wasn't nicht kein nie pas jamais nunca jamás".split()
REPORTS = "said says wrote writes called calls quoted sagte schrieb nannte dit écrit dijo escribió llamó".split()

# Words between a negation and the insult that it denies, at most.
NEGATION_REACH = 3

STATES = ("insult", "targeted insult", "denied insult", "reported insult", "threat", "targeted threat", "second insult")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
# Share of the toxic texts from which on a unit counts as an insult by itself.
COMMON_SHARE = 0.1
# Lengths of the word beginnings that the fit considers.
_STEMS = range(4, 8)


def match_clause(words: list[str], is_insult) -> str | None:
    """The state in which the grammar leaves a clause, or None when nothing in it matches."""
    kind = None
    targeted = denied = reported = False
    since_negation = NEGATION_REACH + 1
    for word in words:
        if word in NEGATIONS:
            since_negation = 0
            continue
        since_negation += 1
        if word in TARGETS:
            targeted = True
        elif word in REPORTS:
            reported = reported or kind is None  # "X said" opens the report; afterwards it is an aside
        elif is_insult(word):
            if kind != "insult":
                denied = since_negation <= NEGATION_REACH
            kind = "insult"
        elif word in THREATS and kind is None:
            kind = "threat"
    if kind is None:
        return None
    if kind == "insult" and reported:
        return "reported insult"
    if kind == "insult" and denied:
        return "denied insult"
    return f"targeted {kind}" if targeted else kind


class Grammar:
    """The transducers for one lexicon of insults; an entry ending in ``*`` stands for every word it begins."""

    def __init__(self, insults: list[str]):
        self.words = {x for x in insults if not x.endswith("*")}
        self.stems = tuple(x[:-1] for x in insults if x.endswith("*"))
        self.finder = ahocorasick.Automaton()
        for x in {*self.words, *self.stems, *THREATS}:
            self.finder.add_word(x, len(x))
        self.finder.make_automaton()

    def is_insult(self, word: str) -> bool:
        return word in self.words or word.startswith(self.stems)

    def states(self, text: str | None) -> np.ndarray:
        """How many clauses of the text end in each of ``STATES``.

        One pass finds where an insult or threat may begin; only the clauses
        around those places are read by the transducers.
        """
        found = np.zeros(len(STATES))
        lower = (text or "").lower()
        done, insults = 0, 0
        for end, length in self.finder.iter(lower):
            start = end - length + 1
            if start < done or (start and lower[start - 1].isalpha()):
                continue
            first = max(lower.rfind(mark, done, start) for mark in ".!?;:\n") + 1 or done
            stop = _CLAUSE_END.search(lower, end)
            last = stop.start() if stop else len(lower)
            words = _WORD.findall(lower, first, last)
            state = match_clause(words, self.is_insult)
            if state:
                found[STATES.index(state)] += 1
            insults += sum(map(self.is_insult, words))
            done = last
        found[-1] = max(0, insults - 1)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults and, for each state of the grammar, its weight; ``bias`` is the log-odds of a text without a match."""

    insults: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, states: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.bias + np.log1p(states) @ self.weights))))


def _units(text: str) -> set[str]:
    """The distinct words of a text and the beginnings that they share with other words."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in _STEMS if len(w) > n}


def _lexicon(labelled: DataFrame, min_texts: int, purity: float) -> list[str]:
    """Words and word beginnings that tell toxic texts from others.

    Greedy: the unit found in most toxic texts that no earlier unit explains
    comes next, so words that merely repeat in copies of one toxic text add
    nothing once its insults are taken. Then come units found in a large share
    of all toxic texts, which usually stand beside another insult.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(_units(text))
            names = list(seen[0].keys() | seen[1].keys())
            counts = [[seen[k][name] for name in names] for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array(c, pa.int64()) for c in counts)], ["unit", "toxic", "other"])

    counts = labelled.mapInArrow(count, "unit string, toxic long, other long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    pure = counts.where((F.col("toxic") >= min_texts) & (F.col("toxic") >= purity * (F.col("toxic") + F.col("other"))))
    candidates = {r.unit for r in pure.select("unit").collect()}

    texts_of: dict[str, set[int]] = defaultdict(set)
    i = -1
    for i, row in enumerate(labelled.where("toxic = 1").toLocalIterator()):
        for unit in candidates & _units(row.text):
            texts_of[unit].add(i)
    common = {u: len(t) for u, t in texts_of.items() if len(t) >= max(min_texts, COMMON_SHARE * (i + 1))}
    chosen: list[str] = []
    while texts_of:
        # Of equally frequent units the whole word comes before its beginning, then the longer, then by name.
        unit = max(texts_of, key=lambda u: (len(texts_of[u]), not u.endswith("*"), len(u), u))
        explained = set(texts_of.pop(unit))
        if len(explained) < min_texts:
            break
        chosen.append(unit)
        for other in list(texts_of):
            texts_of[other] -= explained
            if len(texts_of[other]) < min_texts:
                del texts_of[other]
    for unit in sorted(common, key=lambda u: (u.endswith("*"), -len(u), u)):
        stem = unit.rstrip("*")
        if not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(unit)
    return chosen


def fit(labelled: DataFrame, min_texts: int = 3, purity: float = 0.9, penalty: float = 0.5) -> ToxicityModel:
    """Learn from ``labelled`` (``text``, ``toxic`` 0 or 1), a sample small enough for the driver.

    Rows with a NULL in either column are left out. An insult occurs in at least
    ``min_texts`` toxic texts, which are ``purity`` or more of its texts. The
    states' weights come from logistic regression with an L2 ``penalty``.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IN (0, 1)")
    insults = _lexicon(rows, min_texts, purity)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults)
        for batch in batches:
            states = [grammar.states(t).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(states, pa.list_(pa.float64())), batch.column(1)], ["states", "toxic"])

    seen = rows.mapInArrow(read, "states array<double>, toxic int").groupBy("states", "toxic").count().collect()
    if not seen:
        return ToxicityModel((), np.zeros(len(STATES)), -1.0)
    x = np.array([[1.0, *np.log1p(r.states)] for r in seen])
    y, n = np.array([r.toxic for r in seen], float), np.array([r["count"] for r in seen], float)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * len(STATES))
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (y - p)) - ridge @ w
        w += np.clip(np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, gradient), -2, 2)
    return ToxicityModel(tuple(insults), w[1:], float(w[0]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1) and the array ``states`` of matched clauses per state.

    ``carry`` names the columns to keep (all by default); columns already called
    score or states are replaced. NULL and empty texts match nothing and get the
    score of such a text; repeated rows get equal results.
    """
    keep = [c for c in (docs.columns if carry is None else carry) if c not in ("score", "states")]
    source = docs.select(*keep, F.col(text).alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("score", T.DoubleType()), T.StructField("states", T.ArrayType(T.DoubleType()))])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(list(model.insults))
        for batch in batches:
            values = iter(batch.column(len(keep)))
            states = []
            while part := [v.as_py() for v in islice(values, 64)]:
                states += [grammar.states(t) for t in part]
            columns = [*batch.columns[:-1], pa.array(map(model.score, states), pa.float64()), pa.array([s.tolist() for s in states], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "score", "states"])

    return source.mapInArrow(predict, schema)
