"""The toxicity model on texts made up for these tests; the insults are invented words."""

import random
import zlib

import numpy as np
import pytest

from tallyflow.llm import toxicity
from tallyflow.llm.toxicity import held_out, score_toxicity, train_model, training_rows

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "mi", "tu") for b in ("len", "rat", "sor") for c in ("a", "et", "im", "os")]
INSULTS = ["grublort", "snazwick", "plimfrack"]


def corpus(spark, n=900):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        toxic = int(i % 4 == 0)
        if toxic:
            insult = rng.choice(INSULTS)
            # Every third insult is misspelled by one letter.
            at = rng.randrange(1, len(insult))
            words.insert(rng.randrange(len(words)), insult[:at] + "x" + insult[at + 1:] if i % 3 == 0 else insult)
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string"), rows


def test_held_out_documents_are_told_apart(spark):
    docs, rows = corpus(spark)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(10 ** 6, None)], "doc_id long, toxic int")
    texts, toxic = training_rows(docs, labels)
    kept = {text for i, text, _ in rows if zlib.crc32(str(i).encode()) % 5}
    assert set(texts) == kept and 0 < sum(toxic) < len(toxic)
    scored = {row.doc_id: row for row in score_toxicity(docs, train_model(texts, toxic)).collect()}
    held = [(scored[i].predicted, label) for i, text, label in rows if text not in kept]
    assert all(scored[i].held_out == (text not in kept) for i, text, _ in rows)
    assert sum(p == label for p, label in held) >= 0.95 * len(held)


def test_nothing_to_learn_from(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "some text"), (2, "")], "doc_id long, text string")
    for texts, toxic in (([], []), (["one text", "another"], [0, 0]), (["a b c"] * 3, [0, 0, 1])):
        scored = score_toxicity(odd, train_model(texts, toxic)).collect()
        assert len(scored) == 4 and all(0 <= row.score < 0.5 and row.predicted == 0 for row in scored)
    assert score_toxicity(odd.limit(0), train_model([], [])).collect() == []
    assert odd.where(held_out(odd.doc_id)).count() <= 3


def test_words_are_looked_up_once_and_scored_as_whole_bags(monkeypatch):
    # Made-up words, some with letters outside of ASCII; each is a new word with shared n-grams.
    texts = ["grublört ßnazwick ba", "balen grublört", "mïra 東京都庁 kolen", "", "kolen kolen balen ßnazwick"]
    model = toxicity.train_model(texts * 20, [1, 1, 0, 0, 0] * 20)
    grams = {word: {f"<{word}>", *(f"<{word}>"[i:i + n] for n in (3, 4, 5) for i in range(len(word) + 3 - n))}
             for text in texts for word in text.split()}
    asked = []
    whole = toxicity.subwords
    monkeypatch.setattr(toxicity, "subwords", lambda word: asked.append(word) or whole(word))
    score = model.scorer()
    for text in texts:
        bag = {zlib.crc32(gram.encode()) % toxicity.BUCKETS for word in text.split() for gram in grams[word]}
        rows = [row for row, bucket in enumerate(model.buckets.tolist()) if bucket in bag]
        mean = model.vectors[rows].mean(axis=0) if rows else np.zeros(toxicity.DIMENSIONS)
        clean, toxic = mean @ model.weights + model.bias
        assert score(text) == pytest.approx(1 / (1 + np.exp(clean - toxic)), abs=1e-12)
    assert sorted(asked) == sorted(grams)


def test_subwords_of_short_repeating_and_accented_words():
    # Made-up words; a repeated n-gram is looked up as often as it occurs and counts once in a bag.
    def buckets(*grams):
        return sorted(zlib.crc32(gram.encode()) % toxicity.BUCKETS for gram in grams)

    assert sorted(toxicity.subwords("a")) == buckets("<a>", "<a>")
    assert sorted(toxicity.subwords("ßé")) == buckets("<ßé>", "<ßé", "ßé>", "<ßé>")
    repeated = ["<aaaa>", "<aa", "aaa", "aaa", "aa>", "<aaa", "aaaa", "aaa>", "<aaaa", "aaaa>"]
    assert sorted(toxicity.subwords("aaaa")) == buckets(*repeated)
    assert [bag.tolist() for bag in toxicity.text_bags(["AAAA aaaa", ""])] == [sorted(set(buckets(*repeated))), []]
