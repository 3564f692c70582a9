"""One ``(spark, folder)`` function per text job, over the tables ``<folder>/<name>.parquet``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart.llm import contamination, language, licences, main_text, manifest, near_duplicates, packing, quality, repeats, toxicity, url_rules, warc, whitening
from glowmart.llm.tables import bounded_sample, fold, read_table, sample_per_group, stored
from glowmart.sources.tables import new_run_folder

# Labelled rows that a classifier is fitted on, at most: of each language, and in all.
LANGUAGE_FIT_ROWS = 5_000
TOXICITY_FIT_ROWS = 20_000

# Tokens per training sequence, and the vocabulary that counts them.
SEQUENCE_TOKENS = 1024
VOCABULARY = "byte_bpe_50k.tiktoken"

# Steps per unit when embeddings are rounded to whole numbers, the number of the step at 0, the
# largest entry that is still an embedding's, and how many components are kept.
EMBEDDING_STEPS = 64
EMBEDDING_ZERO = 1_000_000
LARGEST_ENTRY = 2.0**33
COMPONENTS = 32

# Which pages to take: host, path prefix, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def language_filters(docs: DataFrame) -> language.LanguageFilters:
    """Language filters fitted on a bounded sample per language of the labelled documents outside the held-out quarter."""
    labelled = docs.where((fold("doc_id", 4) != 2) & F.col("lang").isNotNull())
    return language.fit(sample_per_group(labelled, "lang", "doc_id", LANGUAGE_FIT_ROWS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    found = language.with_language(docs, language_filters(docs), carry=["doc_id"])
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on a bounded sample of the labels outside the held-out fifth."""
    usable = labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample = F.broadcast(bounded_sample(usable, "doc_id", TOXICITY_FIT_ROWS))  # bounded by its parameter
    return toxicity.fit(stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic"), "toxicity-sample"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth of the documents are held out from fitting."""
    docs = read_table(spark, folder, "documents")
    found = toxicity.with_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")), carry=["doc_id"])
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vocabulary_file() -> str:
    """The vocabulary, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in training sequences."""
    pieces = packing.tokenize(read_table(spark, folder, "documents"), vocabulary_file(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether line-first cleaning keeps it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.clean(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document's notices name: the closest match, its score, and all of them."""
    found = licences.find_notices(read_table(spark, folder, "documents"))
    best = F.get("notices", F.lit(0))
    return found.select(
        "doc_id", best["licence"].alias("licence"), best["score"].alias("score"),
        F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["licence"]))).alias("licences"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the URL rule that fits it best and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = contamination.n_covered(F.col("hits"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest doc_id stays."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 100 bytes that occurred earlier are gone."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"), carry=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from the archives."""
    index = warc.write_archives(read_table(spark, folder, "pages"), new_run_folder(spark, "warc"))
    records = warc.read_records(index).withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url")
    records = stored(records, "warc-records")
    responses = records.where("record_type = 'response'").groupBy("digest").agg(F.max("payload_bytes").alias("full_bytes"))
    revisits = records.where("record_type = 'revisit'").join(responses, "digest").withColumn("payload_bytes", F.col("full_bytes"))
    return records.where("record_type = 'response'").unionByName(revisits.drop("full_bytes")).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page and its length."""
    return main_text.with_main_text(read_table(spark, folder, "pages"), carry=["page_id", "url"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, rounded to whole steps, along the main components of all of them, one row per component.

    ``deviation`` is its exact squared distance from the mean, times the squared
    number of embeddings; NULL where that exceeds a long.
    """
    rows = whitening.usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", LARGEST_ENTRY)
    steps = F.transform("embedding", lambda v: F.floor(EMBEDDING_STEPS * v.cast("double")) + EMBEDDING_ZERO)
    rows = stored(rows.select("vec_id", steps.alias("steps")), "embedding-steps")
    model = whitening.fit(rows, "steps", COMPONENTS)
    whitened = whitening.with_whitened(rows, "steps", model)
    spread = whitening.moments(whitened, "whitened").covariance - np.eye(len(model.variances))

    sums = F.lit(model.sums.tolist()).cast("array<long>")
    apart = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    one = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return one.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(float(np.abs(spread).max(initial=0.0))).alias("identity_error"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a hash tree over all of them, and whether a changed text is found out.

    For a fifth of the documents the proof is checked against a copy whose text has been put in lower case.
    """
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.record_digest(*fields, "text").alias("leaf"), manifest.record_digest(*fields, tampered).alias("checked"))
    proved = manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    siblings = F.flatten(F.transform("proof", lambda step: step["siblings"]))
    folded = proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        manifest.folded_root("checked", "proof").alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
