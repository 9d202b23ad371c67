"""The filter audit against a replay of every order in plain Python."""

import re
from itertools import permutations

import pytest

from batchledger.llm import filter_audit
from batchledger.llm.filter_audit import audit_filters, judge_filters
from batchledger.llm.tries import TextTrie

WORDS = " ".join(f"word{n}" for n in range(210))
SAME = "again " * 205
DOCS = [
    (1, WORDS, "a"), (2, WORDS, "a"), (3, WORDS + " Tail", None), (4, SAME, "a"), (5, SAME, "b"), (6, None, "b"), (7, "", "b"),
    (8, "UPPER | case", "b"), (9, "é x\x0b" * 300, ""), (10, WORDS[:-1], "a"), (11, "a#b", "c"), (0, WORDS, "c"), (12, "ÀÉ A", "a"),
    (13, WORDS.upper(), "b"), (14, WORDS + "\n" + WORDS, "a"), (15, WORDS + " $", "a"), (15, WORDS + " $", "a"), (None, WORDS, "a"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (8, None, 1), (99, 1, 1), (15, 1, None)]


def expected_fails(docs):
    result = []
    key = lambda n: float("inf") if n is None else n
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and key(n) < key(doc_id) for n, t, _ in docs),
        }
        result.append((doc_id, source or "", "".join(c for c in "ABCDE" if checks[c])))
    return result


def replay(docs, labels):
    fails, marks = expected_fails(docs), {n: (q == 1, t == 1) for n, q, t in labels}
    rows = {}
    for part in {p for _, p, _ in fails}:
        here = [(n, set(f)) for n, p, f in fails if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, letter in enumerate(order, 1):
                gone = [n for n, f in left if letter in f]
                left = [(n, f) for n, f in left if letter not in f]
                shapley[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in here) - len(gone), sum(f == {letter} for _, f in here),
                    sum(marks.get(n, (0, 0))[0] for n in gone), sum(marks.get(n, (0, 0))[1] for n in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, source string").repartition(3)


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_fails_like_brute_force(docs, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", limit)
    order = lambda rows: sorted(map(str, rows))
    assert order(map(tuple, judge_filters(docs).collect())) == order(expected_fails(DOCS))


def test_counts_like_a_replay(spark, docs):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found} == replay(DOCS, LABELS)
    assert len(found) == 600 * 4
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_trie_holds_smallest_ids():
    trie = TextTrie()
    texts = [b"romane", b"romanus", b"romulus", b"", b"rom", b"romane", b"romane"]
    repeats = [trie.insert(text, key, key) for text, key in zip(texts, [5, 1, 2, 3, 4, 6, 0])]
    assert repeats == [[], [], [], [], [], [6], [5]]
    assert dict(trie.traverse()) == {b"romane": [0], b"romanus": [1], b"romulus": [2], b"": [3], b"rom": [4]}
