"""Corpus operators against plain Python versions, on small texts made up for these tests."""

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tallyflow import session
from tallyflow.llm import (
    benchmark_index, bpe, exact_repeats, licenses, near_copies, page_text, passages, quality, shards, toxicity,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstué") for _ in range(rng.randint(2, 8))) for _ in range(n))


SHARED = prose(1, 60)
LONG = prose(2, 150)
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace(LONG.split()[70], "edited", 1)), (4, prose(3, 40) + " " + SHARED),
    (5, SHARED + " " + prose(4, 90)), (6, None), (7, ""), (8, " \n\t "), (9, "two words"), (10, "TWO Words"),
    (11, "Released under the MIT License. Apache-license; mit license"), (12, "word " * 400), (13, "x" * 3000),
    (14, "same line of text here\n" * 6), (15, "İK ẞ 日本語 \U0001F600 it's  12!"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # "count", "text_key" and "start" clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, "a", 1, 2) for i, t in TEXTS], "doc_id long, text string, count string, text_key int, start int")


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_licenses(docs):
    found = rows(licenses.scan_licenses(docs))
    assert len(found) == len(TEXTS)
    row = found[11]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (9, 3, 3, 7)
    assert row.base_labels == "apache,mit" and row.score == 0.9
    assert found[6].n_words == 0 and found[6].first_word is None and found[6].labels == ""
    for i, text in TEXTS:
        assert found[i].n_words == len(ALNUM.findall((text or "").translate(LOWER)))


def test_longer_license_name_hides_the_shorter(spark):
    docs = spark.createDataFrame([(1, "under the GNU General Public License, version 3.")], "doc_id long, text string")
    assert [r.label for r in licenses.detect_licenses(docs).collect()] == ["gpl-3.0"]


def shortest_match(pattern: str) -> str:
    """The words of a license rule without its optional parts."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", pattern)) != pattern:
        pattern = shorter
    pattern = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", pattern).replace("[cs]", "s")
    return re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", pattern))


def test_every_license_rule_finds_a_text_of_its_own(spark):
    cases = [(label, shortest_match(pattern)) for label, _, pattern in licenses.LICENSE_NAMES + licenses.CLAUSES]
    cases += [(label, f"SPDX-License-Identifier: {label.upper()}") for label, _, _ in licenses.LICENSE_NAMES]
    cases += [("apache-2.0", "Released under Apache 2.0"), ("cc-by", "Text: CC-BY"), ("wtfpl", "WTFPL")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = rows(licenses.scan_licenses(docs))
    assert [case for i, case in enumerate(cases) if case[0] not in found[i].labels.split(",")] == []


def test_quality_measures(docs):
    found = rows(quality.measure_quality(docs))
    for i, text in TEXTS:
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert {i for i, row in found.items() if row.kept} == {1, 2, 3, 4, 5}
    assert {row.doc_id for row in quality.keep_quality(docs).collect()} == {1, 2, 3, 4, 5}


def test_toxicity_finds_unseen_misspellings():
    # Insults and texts are made up for this test.
    rng = random.Random(5)
    texts, labels = [], []
    for k in range(400):
        words = prose(100 + k, 30).split()
        if k % 2:
            words[rng.randrange(30)] = rng.choice(["blockhead", "blockheads", "numbskull", "nitwit"])
        texts.append(" ".join(words))
        labels.append(k % 2)
    model = toxicity.train_model(texts, labels)
    clean = [model.score(prose(900 + k, 31)) for k in range(60)]
    assert sum(score < 0.5 for score in clean) >= 57
    for unseen in ("blokhead", "numbskulls", "nittwit", "blockheadz"):
        rude = [model.score(prose(1000 + k, 30) + " " + unseen) for k in range(60)]
        assert sum(r > c for r, c in zip(rude, clean)) >= 54
    assert 0 <= model.score("") <= 1


def test_repeated_passages(docs):
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert {(2, 1), (5, 4)} <= found and {d for d, _ in found} <= {2, 3, 5, 12}
    kept = rows(passages.remove_passages(docs))
    assert 2 not in kept and kept[4].text == dict(TEXTS)[4]
    assert kept[5].text.split() == dict(TEXTS)[5].split()[60:]
    assert kept[6].text is None and kept[9].text == "two words"


def test_passages_from_equally_good_sources(spark):
    # Every text holds two of twelve passages, so it shares as much with several earlier texts.
    pool = [prose(200 + k, 60) for k in range(12)]
    picks = [(k % 12, (k * 5 + k // 12 + 1) % 12) for k in range(300)]
    picks = [(a, b) for a, b in picks if a != b]
    docs = spark.createDataFrame([(i, " ".join([pool[a], prose(1000 + i, 20), pool[b]])) for i, (a, b) in enumerate(picks)],
                                 "doc_id long, text string").repartition(8)
    covered = {}
    for r in passages.repeated_passages(docs).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    seen = set()
    for i, (a, b) in enumerate(picks):
        expected = set(range(60)) if a in seen else set()
        expected |= set(range(80, 140)) if b in seen else set()
        assert expected <= covered.get(i, set()), i
        seen |= {a, b}


def test_passages_whose_parts_stand_in_earlier_texts(spark):
    # Earlier texts hold parts of a passage that are too short to count; two later texts hold all of it.
    texts, expected = [], set()
    for k in range(20):
        words = prose(3000 + k, 60).split()
        for part in (words[:35], words[15:50], words[25:]):
            texts.append(" ".join([prose(4000 + len(texts), 60), *part, prose(5000 + len(texts), 60)]))
        for _ in range(2):
            texts.append(" ".join([prose(4000 + len(texts), 60), *words, prose(5000 + len(texts), 60)]))
        expected.add((len(texts) - 1, len(texts) - 2, 60, 120))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found} == expected


def test_edited_passages_that_share_one_window(spark):
    texts = []
    # With these seeds, each two texts share no other window.
    for k in [270, 1230, 1411, 1608, 1863, 2074]:
        words = prose(6000 + k, 52).split()
        texts.append(" ".join([prose(7000 + k, 60), *words, prose(8000 + k, 60)]))
        words[25:27] = ["edited", "here"]
        texts.append(" ".join([prose(9000 + k, 60), *words, prose(10000 + k, 60)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()}
    assert found == {(k + 1, k) for k in range(0, len(texts), 2)}


def test_common_phrases_are_not_stored(spark, tmp_path, monkeypatch):
    # Every text is made up of common phrases with words of its own between them; only the last two share a passage.
    phrases = [prose(20000 + k, 7) for k in range(40)]
    texts = [" ".join(f"{phrases[(i * 7 + k * k) % 40]} {prose(30000 + i * 20 + k, 20)}" for k in range(20)) for i in range(300)]
    texts += [f"{prose(40001, 80)} {SHARED}", f"{prose(40002, 80)} {SHARED}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(session, "checkpoint_root", lambda _: str(tmp_path))
    assert [(r.doc_id, r.source_id) for r in passages.repeated_passages(docs).collect()] == [(301, 300)]
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts)) / 20


def test_texts_that_repeat_themselves_have_each_key_once(spark):
    texts = ["word " * 400, (prose(50000, 30) + " ") * 20, "word " * 400]
    keys = passages.passage_keys(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id for row in keys} == {0, 1, 2} and len(keys) == len(set(keys))


def test_encoding_matches_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded, digests = rows(bpe.encode_texts(docs, path)), rows(bpe.digest_tokens(docs, path))
    for i, text in TEXTS:
        assert list(encoded[i].token_ids) == library.encode_ordinary(text or "")
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("indexed", [3000, 2])
def test_exact_repeats(docs, monkeypatch, indexed):
    monkeypatch.setattr(exact_repeats, "INDEXED", indexed)
    found, seen = rows(exact_repeats.cut_repeats(docs)), set()
    for i, text in TEXTS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert found[i].n_removed == sum(gone)
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone) if not g)


def test_near_copies(docs):
    found = rows(near_copies.near_copy_components(docs))
    assert {i: r.component_id for i, r in found.items() if r.component_id != i} == {2: 1, 3: 1, 10: 9}
    assert found[6].n_shingles == 0 and found[9].n_shingles == 1
    assert {r.doc_id for r in near_copies.drop_near_copies(docs).collect()} == {i for i, _ in TEXTS} - {2, 3, 10}


def test_shards(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', cast(id % 50 as int))").alias("text"))
    placed = shards.assign_shards(docs, 7).collect()
    sizes, slots = {}, {}
    for row in placed:
        assert row.size == 16 + 2 * (row.doc_id % 50)
        sizes[row.shard] = sizes.get(row.shard, 0) + row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 2 * 116
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_contamination(docs, spark):
    words = ALNUM.findall(SHARED)
    items = spark.createDataFrame([("a", " ".join(words[5:25])), ("b", "MIT license"), ("c", None), ("d", prose(77, 12))],
                                  "item_id string, text string")
    found = rows(benchmark_index.measure_contamination(docs, items))
    assert {i: (r.n_hit, r.n_items) for i, r in found.items() if r.contaminated} == {4: (20, 1), 5: (20, 1), 11: (4, 1)}
    assert found[4].items_sha256 == hashlib.sha256(b"a").hexdigest()
    assert {r.doc_id for r in benchmark_index.drop_contaminated(docs, items).collect()} == {i for i, _ in TEXTS} - {4, 5, 11}


def test_page_text(spark):
    # Pages are made up for this test.
    article = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><p>Menu</p></nav>"
               "<div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One<br>two  <b>three</b><p>Four</article>"
               "<div id=comments><p>First!</p></div><footer>Foot</footer></body></html>")
    plain = "<body><p>Site name</p><p>Story {}</p><p>All about the {} of this page and more</p><p>Contact</p></body>"
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", article), (2, None, None), (3, "http://b.example/p/1", plain.format("one", "first subject")),
         (4, "http://b.example/p/2", plain.format("two", "second matter"))], "page_id long, url string, html string")
    found = rows(page_text.extract_text(pages), "page_id")
    assert found[1].text == "A & B\n\nOne two three\n\nFour"
    assert (found[2].text, found[2].n_chars) == ("", 0)
    assert found[3].text == "Story one\n\nAll about the first subject of this page and more"


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (licenses.scan_licenses(none), quality.measure_quality(none), passages.repeated_passages(none),
                   exact_repeats.cut_repeats(none), near_copies.near_copy_components(none), shards.assign_shards(none),
                   benchmark_index.measure_contamination(none, items)):
        assert result.count() == 0
    assert benchmark_index.measure_contamination(docs, items).where("contaminated").count() == 0


def test_stages_keep_the_columns(docs, spark, tmp_path):
    spark.createDataFrame([("a", prose(77, 12))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
    assert {r.doc_id for r in table.collect()} == {1, 4, 5}
