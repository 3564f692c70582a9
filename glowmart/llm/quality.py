"""Line-first cleaning of web text, in built-in SQL functions only.

Rules look at one line at a time: menus, boilerplate phrases, lines of symbols
and unfinished scraps go. A document is then rejected when the lines that failed
held too much of it, or when the document as a whole is too short or too
repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowmart.llm.tables import SPACE

SPACES = " \t\n\u000b\f\r"
SYMBOLS = r"[#*$%&|<>]"

# Phrases that mark page furniture rather than prose.
BOILERPLATE = (
    "cookie policy", "privacy policy", "terms of use", "terms of service", "all rights reserved",
    "enable javascript", "sign up", "log in", "subscribe to", "click here", "read more", "share this", "skip to content",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the cleaning; percentages are of code points or words."""

    min_words: int = 50  # of a document
    max_repeated_words: int = 50  # % of a document's words in 3-word windows that occur again
    max_lost: int = 40  # % of a document's word characters in lines that failed
    max_symbols: int = 10  # % of a line's characters
    max_shouted: int = 30  # % of a line's characters that are "!" or "?"
    menu_words: int = 4  # a line of up to so many words must end like a sentence, or more bars than one in so many words part it


def words_of(text: Column) -> Column:
    """The text's words, split at white space; an empty array for NULL or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line reads like prose."""
    bare = F.btrim(line, F.lit(SPACES))
    size = F.length(bare)
    finished = bare.rlike(r"[.!?…:;\"'”»)]$")
    menu = ~finished & ~bare.rlike(rf"^([^{SPACE}]+[{SPACE}]+){{{rules.menu_words}}}")
    listed = F.regexp_count(bare, F.lit("[|•·]")) * rules.menu_words > F.regexp_count(bare, F.lit(f"[{SPACE}]+"))
    symbols = F.regexp_count(bare, F.lit(SYMBOLS)) * 100 > size * rules.max_symbols
    shouted = F.regexp_count(bare, F.lit("[!?]")) * 100 > size * rules.max_shouted
    furniture = F.lower(bare).rlike("|".join(BOILERPLATE))
    return (bare != "") & ~menu & ~listed & ~symbols & ~shouted & ~furniture


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, ``text``) with the word counts that quality rules use.

    Adds n_words, word_chars (code points in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words inside 3-word windows found twice or more, every
    occurrence counted). NULL and blank texts have 0 everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    out = docs.withColumn("__words", words_of(F.col("text"))).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(f"[{SPACE}]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "__lines": lines,
        # Bits that hold any word position of this text.
        "__low": F.expr("shiftleft(1L, length(bin(size(__words)))) - 1"),
    })
    # A window becomes one long: the upper bits of its hash, then its position. Sorting brings equal windows together.
    out = out.withColumn("__windows", F.expr("""
        CASE WHEN n_words < 4 THEN CAST(array() AS array<bigint>)
             ELSE sort_array(transform(sequence(0, size(__words) - 3),
                  i -> (xxhash64(__words[i], __words[i + 1], __words[i + 2]) & ~__low) | i)) END"""))
    out = out.withColumn("__again", F.expr("""
        sort_array(transform(filter(__windows, (x, k) ->
            (k > 0 AND ((x ^ __windows[k - 1]) & ~__low) = 0)
            OR (k + 1 < size(__windows) AND ((x ^ get(__windows, k + 1)) & ~__low) = 0)), x -> x & __low))"""))
    return out.withColumns({
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        # Windows that overlap share words: each adds the words up to the next window's start, three at most.
        "n_repeat_words": F.expr("""
            aggregate(__again, named_struct('n', 0L, 'end', -1L),
                (a, p) -> named_struct('n', a.n + 3 - greatest(0L, a.end - p), 'end', p + 3), a -> a.n)"""),
    }).drop("__words", "__lines", "__low", "__windows", "__again")


def clean(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with their measures, clean_text, base_failed and kept.

    ``clean_text`` holds the lines that read like prose. A document fails the
    base rules when it has under ``min_words`` words or more than
    ``max_repeated_words`` percent of them are repeated; it is kept when it
    passes those and its failed lines held at most ``max_lost`` percent of its
    word characters. A NULL text counts as empty and is not kept; repeated rows
    get equal results. Columns of ``docs`` that share an added name are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = with_measures(docs).withColumn("clean_text", F.array_join(F.filter(F.split(text, "\n"), lambda x: line_passes(x, rules)), "\n"))
    base_failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_words * F.col("n_words"))
    left = F.length("clean_text") - F.regexp_count("clean_text", F.lit(f"[{SPACE}]"))
    enough = left * 100 >= F.col("word_chars") * (100 - rules.max_lost)
    return out.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough)
