"""Text operators against brute force over small tables. All texts are made up for the test."""

import gzip
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from glowmart.llm import contamination, graph, language, licences, near_duplicates, packing, quality, repeats, shingles, toxicity, url_rules, warc
from glowmart.llm.tables import sample_per_group

SCHEMA = "doc_id long, text string, lang string, n_words long, kept string, row long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Prose of invented words, with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(30, 200))) + "." for _ in range(40)]
    passage = " ".join(rng.choices(words, k=40))
    near = prose[0].split(" ")
    near[5] = "changed"
    texts = [*prose, prose[0], " ".join(near), prose[3] + " " + passage, passage + " " + prose[4], "ab" * 400, "é" * 300]
    return [*texts, "", None, " \n\t", "One two.", "One two.", " ".join(words * 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", -1, "clash", 3) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # the first row twice


def _unique(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_bytes_equal_brute_force(docs):
    got = _unique(repeats.without_repeats(docs))
    seen = set()
    for doc_id, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        row = got[doc_id]
        assert bytes(row.kept) == bytes(c for c, g in zip(data, gone) if not g), doc_id
        assert (row.n_bytes, row.n_removed) == (len(data), sum(gone))
        assert row.n_spans == len([x for x in bytes(gone).split(b"\0") if x])
        assert row.row == 3


def test_repeats_ranked_in_parts_are_the_same_and_leave_no_other_tables(spark, docs, monkeypatch):
    scratch = Path(spark.conf.get("spark.checkpoint.dir")) / "glowmart"
    columns = ["doc_id", "kept", "n_removed", "n_spans"]
    whole = sorted(repeats.without_repeats(docs).select(*columns).collect())
    before = set(scratch.iterdir())
    monkeypatch.setattr(repeats, "PART_ROWS", 1)
    assert sorted(repeats.without_repeats(docs).select(*columns).collect()) == whole
    left = {folder.name.rsplit("-", 1)[0] for folder in set(scratch.iterdir()) - before}
    assert left == {"repeats"}


def test_repeats_are_ranked_by_one_shuffle(spark):
    # name, surroundings and document of each sample, made up for the test
    rows = [(1, 7, 3), (1, 7, 5), (2, 8, 3), (2, 9, 4), (2, 9, 6), (3, 5, 2), (4, 6, None), (4, 6, 1)]
    rows = [(i, repeats._FIRST if rank is None else rank, name, around, 0, 100, False) for i, (name, around, rank) in enumerate(rows)]
    ranked = repeats._ranked(spark.createDataFrame(rows, repeats._FOUND_TYPES))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert {r["row"]: r["rank"] > r["first"] for r in ranked.collect()} == {1: True, 2: False, 3: False, 4: True, 7: True}


def test_crowded_names_change_no_repeats(spark, docs, monkeypatch):
    columns = ["doc_id", "kept", "n_removed", "n_spans"]
    whole = sorted(repeats.without_repeats(docs).select(*columns).collect())
    monkeypatch.setattr(repeats, "_crowded", lambda found, total: [r["name"] for r in found.where("name % 3 = 0").select("name").distinct().collect()])
    assert sorted(repeats.without_repeats(docs).select(*columns).collect()) == whole


def test_names_of_very_many_samples_are_crowded(spark):
    found = spark.range(64 * 40).selectExpr("id AS row", "IF(id % 128 = 0, id, 5) AS name", "false AS known")
    assert repeats._crowded(found, 64 * 40) == []
    assert repeats._crowded(found.union(found), 2 * 64 * 40) == [5]


def test_copies_in_one_batch_are_known_before_ranking():
    around, rank = np.array([5, 9, 5, 5, 9, 2], np.uint64), np.array([4, 1, 3, 3, 1, 0])
    assert repeats._known_copies(around, rank).tolist() == [True, False, False, False, False, False]
    assert repeats._known_copies(around[:0], rank[:0]).tolist() == []


def _shingles(text):
    words = WORD.findall((text or "").lower())
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def test_near_duplicate_groups_equal_all_pairs(docs):
    sets = [_shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(sets) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


def test_benchmark_windows_equal_brute_force(spark, docs):
    texts = _texts()
    items = [("a", " ".join(texts[2].split()[4:22])), ("b", "ONE two"), ("c", ""), ("d", None), ("e", "never seen here at all")]
    got = _unique(contamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string")).withColumn("n", contamination.n_covered("hits")))
    words = [re.findall(r"[a-z0-9]+|[^\x00-\x7F]+", (t or "").lower()) for t in texts]
    for doc_id, own in enumerate(words):
        hit, found = set(), set()
        for item, text in items:
            wanted = re.findall(r"[a-z0-9]+", (text or "").lower())
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item)
        assert (got[doc_id].n_words, got[doc_id].n, got[doc_id].item_ids) == (len(own), len(hit), sorted(found)), doc_id


def test_quality_measures(docs):
    got = _unique(quality.clean(docs))
    assert (got[0].n_words, got[0].base_failed, got[0].kept) == (len(_texts()[0].split()), len(_texts()[0].split()) < 50, len(_texts()[0].split()) >= 50)
    assert [got[len(_texts()) - k].n_words for k in (6, 5, 4)] == [0, 0, 0]
    long = got[len(_texts()) - 1]
    assert long.n_repeat_words == long.n_words and long.base_failed


def test_packing_is_gapless_and_tight(spark, docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack(packing.tokenize(docs, vocabulary, 256), 256).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.1 * sum(ends.values()) / 256 + 1
    assert {r.doc_id for r in rows} == set(range(len(_texts())))


def test_ids_equal_the_other_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    other = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    vocabulary = Path(folder, "byte_bpe_50k.tiktoken").read_bytes()
    odd = ["<|endoftext|>", " x <|endoftext|><|endoftext|>  y", "a b　c d\x85e", "x\r\n\n  y ", "٣٤ ½ ǅ ́e​", "😀👩‍💻 don't I'LL", "\x1c\x1d \x00﻿"]
    long = [" " * 1_000_000, "a" + "\n" * 30_000 + "b", "a" + " \t" * 10_000 + " b" + " " * 9_999 + "c", " " * 20_000 + "<|endoftext|>", "\x1c" * 12_000 + "a"]
    for text in odd + long:
        assert packing.encode(text, vocabulary) == other.encode(text, add_special_tokens=False).ids, text[:20]


def test_pieces_equal_ids_cut_by_hand(spark):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: "one two " * 40, 2: None, 3: "", 4: "w " * 31, 5: "x" + " " * 20_000 + "y", 6: "w " * 31}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.pack(packing.tokenize(docs, str(vocabulary), 16), 16).orderBy("doc_id", "piece").collect()
    for doc_id, text in texts.items():
        ids = [*packing.encode(text or "", vocabulary.read_bytes()), 2]
        own = [r for r in rows if r.doc_id == doc_id]
        assert len(own) == -(-len(ids) // 16) and [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 16 for r in own[1:])
        for r in own:
            cut = b"".join(i.to_bytes(4, "little") for i in ids[r.start : r.start + r.length])
            assert r.ids_crc32 == zlib.crc32(cut)
    full = [r.sequence_id for r in rows if r.length == 16]
    assert len(set(full)) == len(full) and not {r.sequence_id for r in rows if r.length < 16} & set(full)


def test_words_hash_alike_in_parts(monkeypatch):
    text = "Some words, and averyveryverylongone  " * 3 + "end"
    whole = shingles.word_hashes(text)
    assert len(whole) == len(text.split()) and len(set(whole.tolist())) == len(set(text.lower().split()))
    for size in (1, 4, 7, len(text)):
        shingles._powers.cache_clear()
        monkeypatch.setattr(shingles, "_PART", size)
        assert shingles.word_hashes(text).tolist() == whole.tolist()
    shingles._powers.cache_clear()


def test_more_languages_than_one_bitmask_holds(spark):
    # Languages made up for the test: each has an alphabet of its own.
    words = {f"l{i:02}": " ".join(chr(0x4E00 + 20 * i + (k * k + j) % 20) * 2 for k in range(9) for j in range(3)) for i in range(70)}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(words.items())] + [(100 + i, words["l00"], "l00") for i in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = sample_per_group(labelled, "lang", "doc_id", 10)
    assert sample.select("lang").distinct().count() == 70 and sample.where("lang = 'l00'").count() < 40
    found = language.with_language(labelled.where("doc_id < 100"), language.fit(sample))
    assert found.where("lang_pred != lang").count() == 0


def test_languages_and_texts_without_letters(spark):
    english, german = "the thing of the other people and their houses ", "der und die schöne straße nicht wie über "
    model = language.fit(spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (None, "en"), ("x", None)], "text string, lang string"))
    rows = [(1, "The other houses"), (2, "Die Straße und der"), (3, None), (4, "12 !"), (5, "")]
    got = _unique(language.with_language(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]


def test_toxicity_grammar_reads_clauses(spark):
    is_insult = {"clod"}.__contains__
    assert toxicity.match_clause("you are a clod".split(), is_insult) == "targeted insult"
    assert toxicity.match_clause("he is not a clod".split(), is_insult) == "denied insult"
    assert toxicity.match_clause("she said clod".split(), is_insult) == "reported insult"
    assert toxicity.match_clause("a fine day".split(), is_insult) is None
    rows = [(f"{chr(97 + i) * 6} clod thing. Nice.", 1) for i in range(12)] + [(f"other{i} thing. Nice.", 0) for i in range(30)] + [(None, 1)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = spark.createDataFrame([(1, "new clod."), (2, "new thing."), (3, None), (4, "")], "doc_id long, text string")
    got = _unique(toxicity.with_toxicity(texts, model))
    assert got[1].score >= 0.5 > max(got[i].score for i in (2, 3, 4))


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow")], "host string, path string, verdict string")
    urls = ["http://b.org/x/", "http://w.A.org/x/1?q", "http://a.org/x/yz#f", "http://borg/", "x", None, "http://a.org/x/yz#f"]
    got = url_rules.judge(spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string"), rules)
    assert [(r.rule, r.verdict) for r in got.orderBy("page_id").collect()] == [
        ("org/", "allow"), ("a.org/x/", "block"), ("a.org/x/y", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("a.org/x/y", "allow")]


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://x/3", "same"), (1, "http://x/1\n", "same"), (2, None, "é\r\n\r\n"), (4, "u", None), (5, "v", "")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archives"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 4)}
    assert bytes(got[2].payload) == "é\r\n\r\n".encode() and got[3].digest == warc.base32_sha1(b"same")
    assert [r.page_id for r in warc.read_records(index.where("url = 'v'")).collect()] == [5]
    member = warc.record(1, "u", b"x", None, False, "2020-01-31T12:00:00Z")
    assert b"\r\nWARC-Date: 2020-01-31T12:00:00Z\r\n" in gzip.decompress(member)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert repeats.without_repeats(none).count() == near_duplicates.near_duplicate_groups(none).count() == quality.clean(none).count() == 0
    items = spark.createDataFrame([], "item_id string, text string")
    assert contamination.find_items(none, items).count() == 0
    assert contamination.find_items(docs, items).where(F.size("hits") > 0).count() == 0
    assert packing.pack(none.select("doc_id", F.lit(0).alias("piece"), F.lit(1).cast("long").alias("length"))).count() == 0


def _pairs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    return set(zip(words, words[1:]))


def test_licence_notices_equal_brute_force(spark):
    # Notices and prose made up for the test.
    grant = next(text for licence, text in licences.PASSAGES if licence == "MIT")
    texts = [
        "Some prose here.\nReleased under the MIT License.", "LICENSED UNDER THE APACHE LICENSE VERSION 2.0", "Prose. All rights reserved. More prose.",
        grant.replace(" copy", "\ncopy") + "\n\nOther words follow here.", "Licensed under CC BY-SA 4.0\nLicensed under the MIT License", grant + " one two " * 90,
        "The cat sat under the tree.", "all", "", None, " \n\n ", "rights reserved " * 50, "é ü. " * 2000,
    ]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in [*enumerate(texts), (0, texts[0])]], "doc_id long, text string, licence string, size long")
    got = licences.find_notices(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 0])
    known = [(licence, _pairs(text)) for licence, text in licences.known_templates()]
    cut = {r.doc_id: r.p for r in docs.select("doc_id", licences.passages(F.col("text")).alias("p")).collect()}
    for row in got:
        want = []
        for k, passage in enumerate(cut[row.doc_id]):
            mine = _pairs(passage)
            scores = [(-2 * len(mine & pairs) / (len(mine) + len(pairs)), licence, k) for licence, pairs in known]
            want += [best for best in [min(scores)] if best[0] <= -0.8]
        assert [(-n.score, n.licence, n.passage) for n in row.notices] == sorted(want), row.doc_id
    named = {r.doc_id: {n.licence for n in r.notices} for r in got}
    assert [named[i] for i in range(7)] == [{"MIT"}, {"Apache-2.0"}, {"all-rights-reserved"}, {"MIT"}, {"CC-BY-SA-4.0", "MIT"}, {"MIT"}, set()]
    assert licences.find_notices(docs.limit(0)).count() == 0
    assert licences.find_notices(docs, licences.templates(spark).limit(0)).where("size(notices) = 0").count() == len(texts) + 1


def test_licence_texts_and_headers_are_named_as_themselves(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
              "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n\nThis program is distributed in the hope "
              "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
              "See the GNU {}General Public License for more details.")
    texts = [(path.stem, "Some prose first.\n\n" + path.read_text()) for path in licences.TEXTS.glob("*.txt")]
    assert {name for name, _ in texts} >= set(licences.CITED)
    texts += [(name, header.format(kind, kind)) for name, kind in (("GPL-3.0", ""), ("LGPL-3.0", "Lesser "), ("AGPL-3.0", "Affero "))]
    got = licences.find_notices(spark.createDataFrame(list(enumerate(t for _, t in texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: {n.licence for n in r.notices} for r in got} == {i: {name} for i, (name, _) in enumerate(texts)}


def test_wrapped_and_commented_notices_are_found(spark):
    # Notices and prose made up for the test.
    grant = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
             "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version.", "",
             "This program is distributed in the hope that it will be useful,", "but WITHOUT ANY WARRANTY; without even the implied warranty of",
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the", "GNU General Public License for more details."]
    texts = ["About us. Licensed under the Apache\nLicense, Version 2.0. See the other pages for all that we have made since we began.",
             "\n".join(f"# {line}" for line in grant), "/*\n" + "\n".join(f" * {line}" for line in grant) + "\n */\nint main"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: {n.licence for n in r.notices} for r in licences.find_notices(docs).collect()} == {0: {"Apache-2.0"}, 1: {"GPL-3.0"}, 2: {"GPL-3.0"}}
    cut = {r.doc_id: r.p for r in docs.select("doc_id", licences.passages(F.col("text")).alias("p")).collect()}
    assert "Licensed under the Apache\nLicense, Version 2.0." in cut[0] and "\n".join(f"# {line}" for line in grant[:4]) in cut[1]


def test_near_copies_without_an_id_link_the_others(spark):
    words = _texts()[0].split(" ")
    copies = [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (0, 1, len(words) - 1)]
    for unnamed in range(3):  # one of the three is the hub of their buckets
        rows = [(None if k == unnamed else k, text) for k, text in enumerate(copies)]
        got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert [r.component_id for r in got] == [min(k for k in range(3) if k != unnamed)] * 3


def test_benchmark_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "so one two three it is"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three")], "item_id string, text string")
    got = _unique(contamination.find_items(docs, items).withColumn("n", contamination.n_covered("hits")))
    assert [(got[i].n, got[i].item_ids) for i in (1, 2)] == [(3, []), (0, [])]


def test_pipeline_keeps_and_drops_single_rows(spark, tmp_path):
    # Documents and the benchmark item are made up for the test.
    prose, item = _texts()[:6], "which of these seven words is the odd one out here"
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, prose[0]), (1, prose[0]), (None, prose[1]), (None, prose[1]), (2, prose[2]), (2, prose[0]), (3, prose[3]), (3, item), (None, item + " now"), (None, prose[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.first_of_near_duplicates, corpus_pipeline.unrepeated_text, corpus_pipeline.uncontaminated):
        docs = stage(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, prose[0]), (None, prose[1]), (2, prose[2]), (3, prose[3]), (None, prose[4])}
    assert docs.count() == 5
