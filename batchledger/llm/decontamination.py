"""Find passages of benchmark items in documents by a prefix-filtered join.

An item's windows of consecutive words must occur whole.  Each window's words
are ordered by how rare they are in the corpus; as all of them must occur, the
rarest one alone is a sufficient prefix to join on.  A match gives the place
where the window would have to lie; the words around it are then compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchledger.llm.urls import LOWER, UPPER
from batchledger.session import materialize

WINDOW = 13
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark bytes that are joined with the corpus in one pass.
PASS_BYTES = 4 << 20


def words_of(text: str = "text") -> Column:
    """Words of a text in order, A-Z lower-cased; null has none."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), NOT_IN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def rare_windows(docs: DataFrame, items: DataFrame, window: int, text: str) -> DataFrame:
    """Every item window with its rarest word to join on.

    Columns: item_id, ``word`` and its ``offset`` in the window, ``length`` and
    ``passage`` (the window's words), and one neighbour of the word, ``near``,
    ``step`` words away.  ``items`` (item_id, words) is small; the corpus is
    only counted for its words.
    """
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    counts = (
        docs.select(F.explode_outer(words_of(text)).alias("word"))
        .join(F.broadcast(placed.select("word").distinct()), "word")
        .groupBy("word")
        .agg(F.count("*").alias("found"))
    )
    counts = materialize(counts, "benchmark-words")
    ahead = Window.partitionBy("item_id").orderBy("at").rowsBetween(0, window - 1)
    length = F.least(F.size("words"), F.lit(window))
    offset = F.col("rarest.at") - F.col("at")
    step = F.when(length == 1, 0).when(offset + 1 < length, 1).otherwise(-1)
    return (
        placed.join(F.broadcast(counts), "word", "left")
        .withColumn("rarest", F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "word", "at")).over(ahead))
        .where(F.col("at") + length <= F.size("words"))
        .where(F.col("rarest.found") > 0)
        .select(
            "item_id",
            F.col("rarest.word").alias("word"),
            offset.alias("offset"),
            length.alias("length"),
            F.array_join(F.slice("words", F.col("at") + 1, length), " ").alias("passage"),
            F.get("words", F.col("rarest.at") + step).alias("near"),
            step.alias("step"),
        )
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """Every place where a whole item window occurs in a document.

    Returns doc_id, item_id, ``start`` and ``end`` (word positions, end not
    included).  The benchmark is joined in passes of about ``PASS_BYTES``, so
    that what is sent to every task stays bounded however large it is.
    """
    items = benchmark.select("item_id", words_of().alias("words")).where(F.size("words") > 0).distinct()
    items = materialize(items, "benchmark-items")
    size = items.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    passes = max(math.ceil(size / PASS_BYTES), 1)
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == n)
        # Items that share an id are told apart while their windows are built.
        part = part.select(F.struct("item_id", F.xxhash64("words").alias("of")).alias("item_id"), "words")
        windows = materialize(rare_windows(docs, part, window, text), "benchmark-windows")
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
        # The outer form keeps Spark from splitting every text twice; the null
        # word of an empty text joins nothing.
        hits = (
            docs.select("doc_id", words_of(text).alias("words"))
            .select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
            .join(F.broadcast(windows), "word")
            .where(F.get("words", F.col("at") + F.col("step")) == F.col("near"))
            .where(F.col("at") >= F.col("offset"))
            .where(F.array_join(F.slice("words", start + 1, F.col("length")), " ") == F.col("passage"))
            .select("doc_id", F.col("item_id.item_id").alias("item_id"), start.alias("start"), (start + F.col("length")).alias("end"))
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5, text: str = "text"
) -> DataFrame:
    """One row for each document: how much of it is benchmark text.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of an item
    window), items (sorted ids, as strings, of the items found) and
    contaminated (n_hit is at least ``percent`` % of the words, and not 0).
    An item shorter than a window must occur whole; items without words and
    null texts match nothing.
    """
    hits = materialize(benchmark_hits(docs, benchmark, window, text), "benchmark-hits")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    by_doc = (
        hits.select("doc_id", "start", "end")
        .distinct()
        .withColumn("covered", covered)
        .groupBy("doc_id")
        .agg(F.sum("covered").alias("n_hit"))
    )
    items = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        docs.select("doc_id", F.size(words_of(text)).cast("long").alias("n_words"))
        .join(by_doc.join(items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
        )
    )
