"""The document pipeline from end to end. All documents and benchmark items are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, letters, words=80):
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)]
    return [" ".join(rng.choices(vocabulary, k=words)) for _ in range(12)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    first, second = _prose(rng, "abcdefg"), _prose(rng, "рстуфхц")
    item = " ".join(_prose(rng, "abcdefg", 14)[0].split())
    passage = " ".join(_prose(rng, "abcdefg", 40)[0].split())
    texts = [(t, "aa") for t in first] + [(t, "bb") for t in second]
    texts += [(first[0] + " end", "aa"), (_prose(rng, "abcdefg")[3] + " " + item, "aa"), (passage + " " + _prose(rng, "abcdefg")[0], "aa"), (passage + " " + _prose(rng, "abcdefg")[1], None)]
    texts += [("yes " + _prose(rng, "abcdefg")[2], "aa"), (None, "aa"), ("", "aa"), ("12 34 !", None), ("書" * 50, None)]
    rows = [(i, text, lang, "s", len(text or "")) for i, (text, lang) in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("long", item), ("short", "Yes"), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_one_after_the_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert set(docs.columns) >= {"doc_id", "text", "lang", "source", "n_chars"}
    known, single, unrepeated, clean = kept
    assert known == set(range(29))  # NULL, empty, digits and an unknown script go
    assert single == known - {24}  # the near copy of document 0
    assert unrepeated == single
    assert clean == single - {25}  # the benchmark passage; one word of an item drops nothing
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(texts[27].text) < len(texts[26].text) and texts[27].n_chars == len(texts[27].text)


def test_run_packs_every_kept_document(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(29)) - {24, 25}
    assert all(0 < r.length <= 1024 for r in pieces)
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = 0
        for offset, length in sorted(spans):
            assert offset == ends
            ends += length
        assert ends <= 1024


def test_run_without_documents(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
