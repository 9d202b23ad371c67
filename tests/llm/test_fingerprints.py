"""Merkle fingerprints against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from batchledger.llm.fingerprints import changed_paragraphs, fingerprint, likeness, merkle_tree, with_next
from batchledger.llm.queries import text_fingerprints

LINES = [f"line {n} has words of its own, and ends." for n in range(40)]
TEXTS = ["\n".join(LINES), "\n".join([*LINES[:20], "a new line", *LINES[20:]]), "\n".join(LINES), "", None, "\n", " é\n", "word"]


@pytest.fixture(scope="module")
def trees(spark):
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(TEXTS)], "doc_id long, text string")
    return rows.select("doc_id", merkle_tree("text").alias("tree")).collect()


def compare(spark, left, right):
    pair = spark.createDataFrame([(left, right)], "a string, b string").select(merkle_tree("a").alias("a"), merkle_tree("b").alias("b"))
    return pair.select(likeness(F.col("a"), F.col("b")), changed_paragraphs(F.col("a"), F.col("b"))).first()


def test_roots_tell_texts_apart(trees):
    roots = {}
    for row in trees:
        roots.setdefault(row["tree"]["root"], set()).add(TEXTS[row["doc_id"]] or "")
    assert all(len(texts) == 1 for texts in roots.values())
    assert len(roots) == len({t or "" for t in TEXTS})


def test_every_paragraph_is_a_leaf(trees):
    for row in trees:
        leaves = [leaf for part in row["tree"]["sections"] for leaf in part["paragraphs"]]
        assert leaves == [hashlib.md5(line.encode()).hexdigest() for line in (TEXTS[row["doc_id"]] or "").split("\n")]


def test_inserted_paragraph_changes_one_section(trees):
    old, new = ({part["hash"] for part in trees[n]["tree"]["sections"]} for n in (0, 1))
    assert len(old) > 2 and 1 <= len(new - old) <= 2


def test_changes_are_located(spark):
    like, changed = compare(spark, TEXTS[1], TEXTS[0])
    assert changed == [hashlib.md5(b"a new line").hexdigest()]
    assert 0.9 < like < 1
    assert compare(spark, TEXTS[0], TEXTS[2]) == (1.0, [])
    assert compare(spark, "some words", "")[0] == 0.0


def test_next_row_across_ranges(spark):
    ids = [*range(0, 900, 7), None]
    rows = spark.createDataFrame([(n, f"t{n}") for n in ids], "doc_id long, text string")
    found = {r["doc_id"]: r["next_text"] for r in with_next(rows, ["text"]).collect()}
    order = sorted(ids[:-1], reverse=True) + [None]
    assert found == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    assert with_next(rows.limit(0), ["text"]).count() == 0


def test_query_edits_the_last_third(spark, tmp_path):
    texts = {9: TEXTS[0], 7: "é" * 10, 5: None, 3: "abcdef", 2: TEXTS[0]}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in text_fingerprints(spark, str(tmp_path)).collect()}
    for n, after in zip(texts, [*list(texts)[1:], 9]):
        text, following = texts[n] or "", texts[after] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[n]["n_chars"] == len(text)
        assert rows[n]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[n]["near_edited"] == 1) == (edited == text)
    assert rows[9]["fingerprint"] == rows[2]["fingerprint"]
    assert rows[9]["near_edited"] > 0.6 > rows[9]["near_next"]
