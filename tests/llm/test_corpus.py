"""Corpus operators against plain Python on small made-up rows, odd ones
included: null, empty and long texts, repeated texts and clashing columns."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchledger.llm.decontamination import score_contamination
from batchledger.llm.language import fit_languages, identify_languages
from batchledger.llm.lines import drop_repeated_lines
from batchledger.llm.mixing import mix_sources, number_places
from batchledger.llm.quality import fit_quality, score_quality
from batchledger.llm.repetition import judge_repetition
from batchledger.llm.sharding import shard_documents
from batchledger.llm.similarity import link_similar
from batchledger.llm.substrings import LENGTH, SEED, find_repeats, remove_repeats
from batchledger.llm.urls import judge_urls
from batchledger.session import checkpoint_root, materialize

SCHEMA = "doc_id long, text string, lang string, source string, slot string, rule string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words, with copies, near copies and a shared passage."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "klmn" for b in ("ä", "o", "ee") for c in ("nd", "st", "r")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = text(120), text(4000)
    texts = [text(rng.randint(1, 200)) for _ in range(40)]
    for k in range(12):
        changed = texts[k].split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [texts[k], " ".join(changed), f"{text(30)}\n{passage}\n{text(9)}"]
    return [*texts, long, long + " end", None, None, "", "  \n ", "one", "123 456"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, None if n % 9 == 0 else "xx", None if n % 7 == 0 else f"s{n % 3}", "old", "old") for n, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_slots_gapless(docs, nothing):
    rows = shard_documents(docs, shards=4).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        sizes[row["shard"]] += row["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row["size"] for row in rows)
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert shard_documents(nothing).count() == 0


def test_mix_stays_within_a_block_of_its_weights(docs, nothing):
    weights = {"s0": 5, "s1": 3, "absent": 9}
    rows = mix_sources(docs, weights, block_chars=500).collect()
    assert len(rows) == docs.count()
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    taken = {row["slot"]: row["source"] for row in rows}
    assert len(taken) == len({(row["source"], row["block"]) for row in rows})
    assert mix_sources(nothing).count() == 0


def test_shards_follow_the_mix(spark, docs):
    docs = docs.select("doc_id", "source", "text")
    mixed = materialize(corpus_pipeline.mix(spark, docs, ""), "mixed")
    sharded = corpus_pipeline.shard(spark, mixed, "").orderBy("shard", "slot").collect()
    wanted = mix_sources(docs).orderBy("slot", "doc_id").collect()
    assert [r["doc_id"] for r in sharded] == [r["doc_id"] for r in wanted]


def test_mix_keeps_exact_weights_over_a_long_run(docs):
    weights = {"s0": 53, "s1": 31, "s2": 13, None: 2}
    rows = number_places(mix_sources(docs, weights, block_chars=7).drop("text")).orderBy("doc_id").collect()
    assert max(row["slot"] for row in rows) > 10_000
    texts, before = made_up_texts(), Counter()
    for row in rows:
        weight = weights[row["source"]]
        assert row["block"] == before[row["source"]] // 7
        assert (row["release"], row["deadline"]) == (row["block"] * 99 // weight, -(-(row["block"] + 1) * 99 // weight))
        assert row["release"] <= row["slot"] < row["deadline"]
        before[row["source"]] += len(texts[row["doc_id"]] or "")
    assert [r["place"] for r in sorted(rows, key=lambda r: (r["slot"], r["doc_id"]))] == list(range(1, len(rows) + 1))


def test_equal_slots_are_ranked_by_id(spark, nothing):
    rows = [(n, None, "x") for n in range(500)] + [(None, "a", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    ranked = number_places(mix_sources(docs).drop("text")).where("source = 'x'").orderBy("place").collect()
    assert [r["doc_id"] for r in ranked] == list(range(500)) and len({r["slot"] for r in ranked}) == 1
    assert number_places(mix_sources(nothing)).count() == 0


def test_url_rules(spark):
    cases = {
        "https://a.example.net/en/1": ("example.net/en/", "allow"),
        "http://EXAMPLE.net/de/1?x#y": ("net/", "block"),
        "http://example.com/de/x": ("example.com/de/", "block"),
        "http://notexample.com/de/x": (None, "allow"),
        "http://b.org/fr/": ("org/fr/", "allow"),
        "http://net": (None, "allow"),
        "net/": (None, "allow"),
        None: (None, "allow"),
        "": (None, "allow"),
    }
    pages = spark.createDataFrame([(n, url, "old") for n, url in enumerate(cases)], "page_id long, url string, rule string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in judge_urls(pages).collect()} == cases
    assert judge_urls(pages.limit(0)).count() == 0


def test_contamination_counts_every_hit_word(spark, docs, nothing):
    texts = made_up_texts()
    items = [(1, " ".join(texts[3].split(" ")[:20])), (2, "one"), (2, None), (3, "!!"), (4, texts[42].split("\n")[1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = set()
    for name, text in items:
        words = word.findall((text or "").lower())
        size = min(13, len(words))
        windows |= {(str(name), tuple(words[k : k + size])) for k in range(len(words) - size + 1) if size}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in score_contamination(docs, benchmark).collect():
        words = word.findall((texts[row["doc_id"]] or "").lower())
        found = [(name, k, len(w)) for name, w in windows for k in range(len(words)) if tuple(words[k : k + len(w)]) == w]
        hit = {k + i for _, k, size in found for i in range(size)}
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted({n for n, _, _ in found}))
    assert score_contamination(nothing, benchmark).count() == 0
    assert score_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repetition_counts(docs, nothing):
    texts = made_up_texts()
    for row in judge_repetition(docs).collect():
        words = WORD.findall(texts[row["doc_id"]] or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {k + i for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for i in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert not (row["kept"] and row["base_failed"])
    assert judge_repetition(nothing).count() == 0


def test_repeated_strings_go_whole(docs, nothing):
    texts = [(t or "").encode() for t in made_up_texts()]
    count = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    for row in remove_repeats(docs).collect():
        text = texts[row["doc_id"]]
        gone = {k + i for k in range(len(text) - 399) if count[text[k : k + 400]] > 1 for i in range(400)}
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
    assert remove_repeats(nothing).count() == 0


def test_rank_tables_go_with_their_round(spark, docs):
    runs = Path(checkpoint_root(spark).removeprefix("file:"), "runs")
    before = {*runs.glob("string-*")}
    assert find_repeats(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), LENGTH, SEED).count() > 0
    left = {*runs.glob("string-*")} - before
    assert left and all(path.name.startswith("string-stretches-") for path in left)


def test_repeated_lines_go_but_for_the_first(docs, nothing):
    rows = {r["doc_id"]: r for r in drop_repeated_lines(docs).collect()}
    seen: list[list[str]] = []

    def near(a: list[str], b: list[str]) -> bool:
        if max(len(a), len(b)) < 4:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    for n, text in enumerate(made_up_texts()):
        kept = []
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            if not any(words == other or near(words, other) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        assert rows[n]["text"] == (None if text is None else "\n".join(kept))
    assert drop_repeated_lines(nothing).count() == 0


def test_three_words_must_stay(spark):
    cases = [
        ("Menu\n\nRead more here\nMenu", "Menu\n\nRead more here"),
        ("Home\n\n Read  more here\nRead more there", "Home\n\nRead more there"),
        ("Menu", ""),
        ("a b c d\na b c d e\na b x d\nb c d\nb c", "a b c d\nb c"),
        ("k l m\nk l m n\nk l", "k l m\nk l"),
        ("Read\u00a0more\u3000here\n\u2003\nb\x1cc", "\u2003\nb\x1cc"),
        (None, None),
    ]
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r["text"] for r in drop_repeated_lines(docs).orderBy("doc_id").collect()] == [kept for _, kept in cases]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_share_a_component(docs, nothing, size, percent):
    sets = []
    for text in made_up_texts():
        words = WORD.findall(text or "")
        sets.append({tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))})
    component = list(range(len(sets)))
    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                old, new = sorted((component[a], component[b]))[::-1]
                component = [new if c == old else c for c in component]
    for row in link_similar(docs, size, percent).collect():
        assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), component[row["doc_id"]])
    assert link_similar(nothing).count() == 0


def test_languages_and_quality_on_held_out_texts(spark, docs, nothing):
    rng = random.Random(3)
    letters = {"aa": "abcdefg", "bb": "tuvwxyz"}
    words = {lang: ["".join(rng.choices(own, k=5)) for _ in range(60)] for lang, own in letters.items()}
    rows = [(n, " ".join(rng.choices(words[lang], k=40)), lang) for n in range(200) for lang in [rng.choice("ab") * 2]]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(made, fit_languages(made.where("doc_id < 150"))).join(made, "doc_id").where("doc_id >= 150")
    assert found.where("lang = lang_pred and not rejected").count() == 50
    odd = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(made)).collect()}
    assert all((odd[n] == "und") == (not re.search(r"[^\W\d_]", t or "")) for n, t in enumerate(made_up_texts()))
    assert fit_languages(nothing) is None and identify_languages(docs, None).where("lang_pred <> 'und'").count() == 0

    labels = made.select("doc_id", (F.col("lang") == "aa").cast("int").alias("quality"))
    scores = score_quality(made, fit_quality(made, labels.where("doc_id < 150"))).join(labels, "doc_id").where("doc_id >= 150")
    assert scores.where("(score >= 0.5) = (quality = 1)").count() >= 48
    assert score_quality(docs, fit_quality(docs, labels.limit(0))).where("score <> 0.5").count() == 0


def test_models_do_not_depend_on_partitions(spark, docs):
    labels = spark.createDataFrame([(n, n % 2) for n in range(len(made_up_texts()))], "doc_id long, quality int")
    spread = docs.repartition(5, "text")
    scores = [{r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(d, labels)).collect()} for d in (docs, spread)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    one, other = (fit_languages(d.withColumn("lang", F.lit("en"))) for d in (docs, spread))
    assert (one.centroids == other.centroids).all()


def test_foreign_texts_are_rejected(spark):
    draw = random.Random(2)
    words = "the of and to in is that for it with was on are by this from have not were which".split()
    own = [" ".join(draw.choices(words, k=draw.choice((12, 60, 300)))) for _ in range(200)]
    letters = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=k)) for k in (60, 300, 2000) for _ in range(10)]
    script = ["".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(k)) for k in (60, 300, 2000) for _ in range(10)]
    model = fit_languages(spark.createDataFrame([(n, t, "en") for n, t in enumerate(own[:100])], "doc_id long, text string, lang string"))
    rows = spark.createDataFrame(list(enumerate([*own[100:], *letters, *script])), "doc_id long, text string")
    rejected = {r["doc_id"] for r in identify_languages(rows, model).where("rejected").collect()}
    assert len([n for n in rejected if n < 100]) <= 2
    assert len([n for n in rejected if n >= 100]) >= 57
