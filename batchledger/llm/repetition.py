"""Quality rules on how much of a text repeats itself.

Rolling hashes of runs of several lengths mark every word inside a run that
the text holds twice; the rules bound the share of characters marked so, and
the share in repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.llm.textbytes import Chunk, chunks, mix, ngram_hash, repeated

#: Most characters, as a share of all, in repeated runs of so many words.
RUN_LIMITS = {5: 0.40, 7: 0.35, 10: 0.30}
#: Most characters, as a share of all, in lines that came before.
LINE_LIMIT = 0.20
BASE_RUN = 3
SYMBOLS = b"#*$%&|<>"

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "run_shares array<double>, line_share double"
)


def covered_words(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words that their text holds twice?"""
    marked = np.zeros(len(words) + 1, np.int64)
    if len(words) >= size:
        within = np.flatnonzero(rows[size - 1 :] == rows[: len(rows) - size + 1])
        keys = ngram_hash(words, size)[within] ^ mix(rows[within].astype(np.uint64) + np.uint64(1))
        twice = within[repeated(keys)[0]]
        marked[twice] += 1
        marked[twice + size] -= 1
    return np.cumsum(marked[:-1]) > 0


def measure(chunk: Chunk) -> pa.RecordBatch:
    starts, ends, rows = chunk.words()
    sums = chunk.prefix_hash()
    words = chunk.span_hash(sums, starts, ends)
    first_bytes = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    chars = first_bytes[ends] - first_bytes[starts]
    all_chars = chunk.per_row(rows, chars)
    total = np.maximum(all_chars, 1)

    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    symbols = np.concatenate([[0], np.cumsum(is_symbol[chunk.data])])

    # Lines that hold a word: they begin at a text's start or after a break.
    breaks = np.flatnonzero(chunk.data == 10)
    line_starts = np.union1d(chunk.offsets[:-1], breaks + 1)
    line_ends = np.append(line_starts[1:], len(chunk.data))
    line_ends = line_ends - np.isin(line_ends - 1, breaks)
    of_word = np.searchsorted(line_starts, starts, "right") - 1
    held = np.unique(of_word)
    line_rows = np.searchsorted(chunk.offsets, line_starts[held], "right") - 1
    lines = chunk.span_hash(sums, line_starts[held], line_ends[held])
    came_before = repeated(lines ^ mix(line_rows.astype(np.uint64) + np.uint64(1)))[1]
    line_chars = np.bincount(of_word, chars, len(line_starts))[held]

    runs = [chunk.per_row(rows, chars * covered_words(words, rows, n)) / total for n in RUN_LIMITS]
    return pa.RecordBatch.from_arrays(
        [
            chunk.batch.column(0).cast(pa.int64()),
            pa.array(chunk.per_row(rows)),
            pa.array(all_chars),
            pa.array(symbols[chunk.offsets[1:]] - symbols[chunk.offsets[:-1]]),
            pa.array(chunk.per_row(line_rows[came_before])),
            pa.array(chunk.per_row(rows[covered_words(words, rows, BASE_RUN)])),
            pa.array(list(np.stack(runs, 1)), pa.list_(pa.float64())),
            pa.array(chunk.per_row(line_rows[came_before], line_chars[came_before]) / total),
        ],
        ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "run_shares", "line_share"],
    )


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (measure(chunk) for chunk in chunks(batches))


def judge_repetition(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text): counts and verdict.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the whole text; ``base_failed`` marks texts
    under ``min_words`` words or with more than half of them in repeated runs
    of three.  ``run_shares`` (one for each length in ``RUN_LIMITS``) and
    ``line_share`` are the repeated characters; ``kept`` needs both within
    their limits.  A null or empty text has no words and is not kept.
    """
    measured = docs.select("doc_id", "text").mapInArrow(measure_batches, SCHEMA)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.col("line_share") <= LINE_LIMIT
    for n, limit in enumerate(RUN_LIMITS.values()):
        within = within & (F.col("run_shares")[n] <= limit)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & within)
