"""What a set of text filters removes together, alone, and in every order.

Four filters look at one text.  The fifth fails every text that a document
with a smaller id holds too, anywhere in the corpus.  To find these, texts are
dealt into ranges by prefixes just long enough to separate them, and each task
inserts its texts into compressed tries whose terminals hold the smallest id.

Which filters a document fails decides what happens to it in any order, so all
orders follow from counts of documents by the set of filters they fail.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchledger.llm.textbytes import Chunk, chunks, mix, repeated
from batchledger.llm.tries import TextTrie, common_length

FILTERS = "ABCDE"
REPEATS = "E"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_UPPER_PERCENT = 2
SYMBOLS = b"#$%&*|"

#: Text bytes that a trie may hold before it is emptied.
TRIE_BYTES = 32 << 20
#: Texts looked at for each range to place the borders, and characters of each.
#: They decide how even the ranges are, not the result.
TEXTS_PER_RANGE = 16
BORDER_CHARS = 512
_LAST = 1 << 63

DEALT = "range int, text binary, doc_id long, part string, fails string"


def failed_filters(chunk: Chunk) -> list[str]:
    """For each text, the letters of the filters A to D that it fails."""
    starts, ends, rows = chunk.words()
    n_words = chunk.per_row(rows)
    keys = chunk.span_hash(chunk.prefix_hash(), starts, ends) ^ mix(rows.astype(np.uint64) + np.uint64(1))
    distinct = n_words - chunk.per_row(rows[repeated(keys)[1]])

    def count(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[chunk.offsets])

    upper = count((chunk.data >= 65) & (chunk.data <= 90))
    points = count((chunk.data & 0xC0) != 0x80)
    failed = [
        n_words < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
        100 * upper > MOST_UPPER_PERCENT * points,
        count(np.isin(chunk.data, list(SYMBOLS))) > 0,
    ]
    return ["".join(letter for letter, fails in zip(FILTERS, row) if fails) for row in zip(*failed)]


def range_borders(docs: DataFrame, ranges: int) -> list[bytes]:
    """Prefixes that cut the texts into ``ranges`` ranges of nearly equal rows.

    Each is as short as it can be to lie above the text before it.  The texts
    looked at are those whose hashes with their ids fall below a limit, so
    their number follows the ranges, not the corpus, and repeated texts stand
    for no more than their share.
    """
    share = min(TEXTS_PER_RANGE * ranges / max(docs.count(), 1), 1.0)
    seen = docs.where(F.xxhash64("text", "doc_id") <= int((share - 0.5) * (1 << 64)) - (share == 1.0)).select(
        F.left("text", F.lit(BORDER_CHARS)).cast("binary").alias("text")
    )
    texts = sorted({row["text"] for row in seen.collect()})
    at = sorted({n * len(texts) // ranges for n in range(1, ranges)} - {0})
    return [texts[n][: common_length(texts[n - 1], texts[n]) + 1] for n in at]


def table(rows: list[tuple], schema: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=pa.schema(schema))


def judge_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of every document: its source ('' for null) and
    the letters of the filters that it fails, in order.

    A null text counts as empty.  A null doc_id counts as larger than all
    others, and rows of equal ids do not repeat each other.  Texts of any
    length are compared whole.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("source", F.lit("")).alias("part"),
    )
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = range_borders(docs, ranges)
    dealt = [
        pa.field("range", pa.int32()),
        pa.field("text", pa.binary()),
        pa.field("doc_id", pa.int64()),
        pa.field("part", pa.string()),
        pa.field("fails", pa.string()),
    ]

    def first_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Judge each text; only the first of equal texts in this task goes on
        with its text, the others are known to repeat it."""
        trie, settled = TextTrie(), []

        def emptied() -> Iterator[pa.RecordBatch]:
            rows = [(n % ranges, None, *entry) for n, entry in enumerate(settled)]
            size = 0
            for text, held in trie.traverse():
                rows += [(bisect_right(borders, text), text, *entry) for entry in held]
                size += len(text) * len(held)
                if size > TRIE_BYTES // 8:
                    yield table(rows, dealt)
                    rows, size = [], 0
            yield table(rows, dealt)

        for chunk in chunks(batches):
            ids, parts = (chunk.batch.column(n).to_pylist() for n in (0, 2))
            data, offsets = chunk.data.tobytes(), chunk.offsets.tolist()
            for n, fails in enumerate(failed_filters(chunk)):
                text = data[offsets[n] : offsets[n + 1]]
                key = _LAST if ids[n] is None else ids[n]
                for doc_id, part, failed in trie.insert(text, key, (ids[n], parts[n], fails)):
                    settled.append((doc_id, part, failed + REPEATS))
            if trie.bytes > TRIE_BYTES or len(settled) > TRIE_BYTES // 256:
                yield from emptied()
                trie, settled = TextTrie(), []
        yield from emptied()

    def first_of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts come sorted, so a trie may be emptied between different ones."""
        trie, before = TextTrie(), None
        for batch in batches:
            rows = []
            for text, *entry in zip(*(batch[name].to_pylist() for name in ("text", "doc_id", "part", "fails"))):
                if text is None:
                    rows.append(entry)
                    continue
                if trie.bytes > TRIE_BYTES and text != before:
                    rows += [e for _, held in trie.traverse() for e in held]
                    trie = TextTrie()
                before = text
                key = _LAST if entry[0] is None else entry[0]
                rows += [(doc_id, part, fails + REPEATS) for doc_id, part, fails in trie.insert(text, key, entry)]
            yield table(rows, dealt[2:])
        yield table([e for _, held in trie.traverse() for e in held], dealt[2:])

    return (
        docs.mapInArrow(first_here, DEALT)
        .repartitionById(ranges, "range")
        .sortWithinPartitions("text")
        .mapInArrow(first_of_all, "doc_id long, part string, fails string")
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every part (source), order of the filters and step.

    Columns: ``part``, ``filter_order``, ``step`` (from 1; its filter is that
    letter of the order), ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fails its filter but went before), ``unique_fails`` (fails
    its filter alone), ``good_lost`` and ``toxic_lost`` (removed here though
    labelled good, or toxic) and ``shapley``: what the filter removes, summed
    over all orders.  Documents without labels count as neither.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    counts = (
        judge_filters(docs)
        .join(marks, "doc_id", "left")
        .groupBy("part", "fails")
        .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    orders = F.lit(["".join(order) for order in permutations(FILTERS)])
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )
    present = F.expr("translate(fails, before, '') = fails")
    failing = F.contains("fails", "filter")
    total = lambda when, of="docs": F.sum(F.when(when, F.col(of)).otherwise(0)).cast("long")
    by_step = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(present & ~failing).alias("kept"),
        total(present & failing).alias("removed"),
        total(~present & failing).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(present & failing, "good").alias("good_lost"),
        total(present & failing, "toxic").alias("toxic_lost"),
    )
    over_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return by_step.withColumn("shapley", over_orders).drop("filter")
