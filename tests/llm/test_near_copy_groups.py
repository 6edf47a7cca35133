"""Groups of near copies against a comparison of all pairs, on texts made up for this test."""

import random
from itertools import combinations

from tallyflow.llm import near_copies


def shingles(text: str) -> frozenset:
    words = text.split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1)))


def test_large_group_of_near_copies(spark, monkeypatch):
    # Small blocks, so that the group fills many of them.
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 20)
    rng = random.Random(11)
    original = [f"w{rng.randint(0, 500)}" for _ in range(120)]
    texts = []
    for k in range(240):
        words = list(original if k % 6 else texts[rng.randrange(len(texts))].split() if texts else original)
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 90)}"
        texts.append(" ".join(words))
    sets = [shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if group[a] != group[b] and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_copies.near_copy_components(docs).collect()}
    assert found == dict(enumerate(group))
    assert 1 < len(set(group)) < 200
