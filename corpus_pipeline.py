"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept. All but the last return the columns of ``documents`` and a number of
every row's own, since a doc_id may be NULL or stand in several rows. The numbers
ascend with doc_id, NULL first; where one document counts as earlier than another, they
decide. In between, documents are written to the session's shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart.llm import contamination, jobs, language, near_duplicates, packing, repeats
from glowmart.llm.tables import read_table, stored
from glowmart.operators.joins import sized_broadcast

# Share of a text's n-grams that its language must know; prose in a learned language has several times as many.
MIN_LANGUAGE_SHARE = 0.1

# Benchmark items of fewer words, such as "Yes", occur in clean documents too: they drop none.
MIN_ITEM_WORDS = 5

# The column with every row's own number.
ROW = "pipeline_row"


def _with_numbers(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ROW, ascending with doc_id. Rows of one doc_id are spread by their texts."""
    order = ["doc_id", F.xxhash64("text")]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id())


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ROW, stored if it is new, so that it stays the same."""
    return docs if ROW in docs.columns else stored(_with_numbers(docs), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """Every row's text, with its own id as doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except the rows whose own id is a doc_id of ``dropped``."""
    rows = dropped.select(F.col("doc_id").alias(ROW))
    return docs.join(sized_broadcast(stored(rows, "dropped")), ROW, "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language that the labelled documents teach: NULL, without letters, or gibberish."""
    found = language.with_language(docs.select(F.struct(*docs.columns).alias("doc"), "text"), jobs.language_filters(docs), carry=["doc"])
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select("doc.*")
    return _with_numbers(stored(known, "known-language"))  # sorting reads its input twice


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, one row of it only."""
    docs = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(_by_row(docs))
    return _without(docs, groups.where("doc_id != component_id"))


def unrepeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes that an earlier document has; a document of which no word is left goes."""
    docs = _numbered(docs)
    left = repeats.without_repeats(docs.withColumns({"doc_id": F.col(ROW), "__name": F.col("doc_id")})).withColumn("doc_id", F.col("__name"))
    # A cut may fall inside a character of several bytes: what is left of it goes too.
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return left.withColumns(changed).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a whole item of MIN_ITEM_WORDS to nine."""
    docs = _numbered(docs)
    items = read_table(spark, folder, "benchmark").where(F.size(contamination.padded_words(F.col("text"))) - 2 >= MIN_ITEM_WORDS)
    found = contamination.find_items(_by_row(docs), items)
    return _without(docs, found.where(F.size("hits") > 0))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences."""
    return packing.pack(packing.tokenize(docs, jobs.vocabulary_file(), jobs.SEQUENCE_TOKENS), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", first_of_near_duplicates),
    ("repeated passages", unrepeated_text),
    ("benchmark decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; returns the last stage's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
