"""All stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def prose(draw, count):
    words = "the of and to in is that for it with was on are by this from have not were which".split()
    return " ".join(draw.choice(words) + draw.choice(["", "", "er", "ing"]) for _ in range(count))


@pytest.fixture
def tables(spark, tmp_path):
    draw = random.Random(3)
    item = prose(draw, 40)
    texts = {n: prose(draw, 120) for n in range(60)}
    texts[60], texts[61] = texts[3], texts[4] + " end"
    texts[62] = prose(draw, 30) + " " + item
    texts[63], texts[64], texts[65] = None, "12345 67", "".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(400))
    rows = [(n, t, "en" if n < 63 else None, f"s{n % 3}" if n % 7 else None, 1.5) for n, t in texts.items()]
    rows += [rows[5], (None, prose(draw, 120), None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size double")
    docs.repartition(3).write.option("maxRecordsPerFile", 9).parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline(spark, tables):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 5)
    try:
        rows = corpus_pipeline.run(spark, tables).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    found = sorted((-1 if r.doc_id is None else r.doc_id) for r in rows)
    assert found == [-1, 0, 1, 2, 3, 4, 5, 5, *range(6, 60)]
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())


def test_stages_on_an_empty_table(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
