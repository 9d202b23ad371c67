"""Clusters of near copies, split over tasks or not, against all pairs."""

import random

import pytest

from batchledger.llm import similarity
from batchledger.llm.similarity import link_similar


def made_up_copies():
    """Drifting copies: neighbours in a chain are alike, its ends are not."""
    draw = random.Random(5)
    texts = []
    for _ in range(3):
        words = [f"w{draw.randrange(10**6)}" for _ in range(60)]
        for _ in range(40):
            words[draw.randrange(60)] = f"w{draw.randrange(10**6)}"
            texts.append(" ".join(words))
            if draw.random() < 0.3:
                words = [*words[30:], *words[:30]]
    return [*texts, *texts[:5], "one two", "one two", None, " "]


def components(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").split()
        sets.append({tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))} if words else set())
    first = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, left in enumerate(sets):
            for b, right in enumerate(sets[:a]):
                if first[a] != first[b] and left and 100 * len(left & right) >= percent * len(left | right):
                    first[a] = first[b] = min(first[a], first[b])
                    changed = True
    return {n: (len(held), label) for n, (held, label) in enumerate(zip(sets, first))}


@pytest.mark.parametrize("part, cell", [(1 << 15, 1 << 22), (7, 500)])
@pytest.mark.parametrize("size, percent", [(5, 80), (3, 90)])
def test_like_all_pairs(spark, monkeypatch, part, cell, size, percent):
    monkeypatch.setattr(similarity, "PART", part)
    monkeypatch.setattr(similarity, "CELL", cell)
    monkeypatch.setattr(similarity, "GROUP", 4 if part == 7 else 32)
    texts = made_up_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row[0]: tuple(row)[1:] for row in link_similar(docs, size, percent).collect()}
    assert found == components(texts, size, percent)
