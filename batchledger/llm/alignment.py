"""Align the tokens that two tokenizers cut from the same texts.

Tokens of both end at byte offsets of the text.  Offsets where both end cut
the text into groups, and the tokens of a group are linked with each other.
How many documents link a pair of ids tells which ids stand for each other.

Tasks work on blocks of texts as Arrow tables: flattened id lists, running
sums of token lengths, a hash join on the ends, and counts per pair.  Spark
merges the counts of the blocks and hands each block the totals it asked for,
so what moves is one row for each pair and block, not one for each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.llm.textbytes import Chunk, chunks
from batchledger.llm.encoders import load_byte_bpe, load_pieces
from batchledger.session import materialize

#: Text bytes of a block.  A task needs some 250 bytes of memory for each.
BLOCK_BYTES = 1 << 20
#: Links that are spelled out at a time.
LINKS_AT_ONCE = 1 << 22

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
FIELDS = [
    pa.field("block", pa.int64()),
    pa.field("is_total", pa.bool_()),
    pa.field("doc_id", pa.int64()),
    *[pa.field(name, pa.int64()) for name in COUNTS],
    pa.field("groups_sha256", pa.string()),
    pa.field("pairs", pa.list_(pa.int64())),
    pa.field("times", pa.list_(pa.int64())),
]
BLOCKS = (
    "block long, is_total boolean, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<long>, times array<long>"
)


class Side:
    """The tokens that one tokenizer cuts from a block's texts."""

    def __init__(self, lists: list[list[int]], tokens: pa.Array):
        ids = pa.array(lists, pa.list_(pa.int32()))
        self.ids = pc.list_flatten(ids).to_numpy()
        self.rows = pc.list_parent_indices(ids).to_numpy()
        self.tokens = tokens
        self.lengths = np.diff(np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1])

    def keep(self, rows: np.ndarray) -> None:
        """Forget the tokens of all other rows."""
        kept = rows[self.rows]
        self.ids, self.rows = self.ids[kept], self.rows[kept]

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes, joined, and the end of each token there."""
        joined = self.tokens.take(pa.array(self.ids)).buffers()[2]
        data = np.frombuffer(joined, np.uint8) if joined is not None else np.zeros(0, np.uint8)
        return data, np.cumsum(self.lengths[self.ids])

    def group(self, last: np.ndarray, groups: int) -> None:
        """Number the groups of tokens that end with the tokens at ``last``."""
        ends = np.zeros(len(self.ids), np.int64)
        ends[last] = 1
        self.last = ends.astype(bool)
        self.groups = np.cumsum(ends) - ends
        self.sizes = np.bincount(self.groups, minlength=groups)
        self.until = np.cumsum(self.sizes)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and count of the different ids of each group."""
        keys, times = np.unique(self.groups << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times


def spaced(chunk: Chunk, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's non-empty texts, each after a space, and their sizes."""
    sizes = np.diff(chunk.offsets)[rows]
    return np.insert(chunk.data, chunk.offsets[:-1][rows], 0x20), sizes + 1


def lossless(side: Side, expected: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which texts do a side's tokens spell exactly?"""
    data, _ = side.spelled()
    found = np.bincount(side.rows, side.lengths[side.ids], len(sizes)).astype(np.int64)
    if np.array_equal(found, sizes) and np.array_equal(data, expected):
        return np.ones(len(sizes), bool)
    at, want = np.append(0, np.cumsum(found)), np.append(0, np.cumsum(sizes))
    return np.array([np.array_equal(data[at[n] : at[n + 1]], expected[want[n] : want[n + 1]]) for n in range(len(sizes))], bool)


def linked_pairs(a: Side, b: Side, row_of: np.ndarray) -> pa.Table:
    """row, pair of ids and number of links, once for each row and pair."""
    single = (a.sizes == 1) & (b.sizes == 1)
    parts = [(row_of[single], a.ids[single[a.groups]].astype(np.int64) << 32 | b.ids[single[b.groups]], np.ones(single.sum(), np.int64))]
    groups_a, ids_a, times_a = a.distinct()
    groups_b, ids_b, times_b = b.distinct()
    count_b = np.bincount(groups_b, minlength=len(single))
    start_b = np.cumsum(count_b) - count_b
    left = np.flatnonzero(~single[groups_a])
    reach = np.cumsum(count_b[groups_a[left]])
    at = 0
    while at < len(left):
        upto = max(int(np.searchsorted(reach, (reach[at - 1] if at else 0) + LINKS_AT_ONCE, "right")), at + 1)
        some = left[at:upto]
        width = count_b[groups_a[some]]
        first = np.repeat(some, width)
        second = np.arange(len(first)) - np.repeat(np.cumsum(width) - width - start_b[groups_a[some]], width)
        parts.append((row_of[groups_a[first]], ids_a[first] << 32 | ids_b[second], times_a[first] * times_b[second]))
        at = upto
    rows, pairs, times = (np.concatenate(column) for column in zip(*parts))
    links = pa.table({"row": rows, "pair": pairs, "times": times})
    return links.group_by(["row", "pair"], use_threads=False).aggregate([("times", "sum")])


def written_groups(a: Side, b: Side, digits: pa.Array) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """All groups as text, with the end there of every A and B token."""
    kinds = len(digits) // 3
    merged = np.empty(len(a.ids) + len(b.ids), np.int64)
    at_a = np.arange(len(a.ids)) + (b.until - b.sizes)[a.groups]
    at_b = np.arange(len(b.ids)) + a.until[b.groups]
    merged[at_a] = a.ids + kinds * a.last
    merged[at_b] = b.ids + 2 * kinds * b.last
    text = digits.take(pa.array(merged))
    ends = np.frombuffer(text.buffers()[1], np.int64)[1 : len(merged) + 1]
    return memoryview(text.buffers()[2] or b""), ends, at_b


def align_block(chunk: Chunk, number: int, tokenizers: tuple, digits: pa.Array) -> pa.RecordBatch:
    """One row for each document, then one with the block's counts by pair."""
    filled = np.flatnonzero(np.diff(chunk.offsets) > 0)
    texts = [t for t in chunk.batch.column(chunk.batch.schema.get_field_index("text")).to_pylist() if t]
    a, b = (Side(t.encode(texts), t.tokens) for t in tokenizers)
    expected, sizes = spaced(chunk, filled)
    exact = lossless(a, expected, sizes) & lossless(b, expected, sizes)
    if not exact.all():
        a.keep(exact)
        b.keep(exact)
    # Both sides now spell the same bytes, so an end names its document too.
    ends = [pa.table({"end": side.spelled()[1], name: np.arange(len(side.ids))}) for side, name in ((a, "a"), (b, "b"))]
    shared = ends[0].join(ends[1], "end", join_type="inner", use_threads=False)
    last_a, last_b = (np.sort(shared[name].to_numpy()) for name in ("a", "b"))
    groups = len(last_a)
    a.group(last_a, groups)
    b.group(last_b, groups)
    row_of = filled[a.rows[last_a]]

    links = linked_pairs(a, b, row_of)
    order = np.argsort(links["row"].to_numpy(), kind="stable")
    held = np.bincount(links["row"].to_numpy(), minlength=chunk.rows)
    totals = links.group_by("pair", use_threads=False).aggregate([("pair", "count")])
    offsets = pa.array(np.append(np.append(0, np.cumsum(held)), len(order) + len(totals)), pa.int32())
    listed = lambda name, total: pa.ListArray.from_arrays(
        offsets, pa.array(np.append(links[name].to_numpy()[order], totals[total].to_numpy()))
    )

    text, written, at_b = written_groups(a, b, digits)
    hashes = [""] * chunk.rows
    final = np.flatnonzero(np.append(b.rows[1:] != b.rows[:-1], True)) if len(b.rows) else b.rows
    start = 0
    for row, end in zip(filled[b.rows[final]].tolist(), written[at_b[final]].tolist()):
        hashes[row] = hashlib.sha256(text[start : end - 1]).hexdigest()
        start = end

    counts = [
        np.bincount(filled[a.rows], minlength=chunk.rows),
        np.bincount(filled[b.rows], minlength=chunk.rows),
        np.bincount(row_of, minlength=chunk.rows),
        np.bincount(row_of, a.sizes * b.sizes, chunk.rows).astype(np.int64),
    ]
    rows = chunk.rows + 1
    ids = chunk.batch.column(chunk.batch.schema.get_field_index("doc_id"))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(rows, number)),
            pa.array(np.arange(rows) == chunk.rows),
            pa.concat_arrays([ids, pa.nulls(1, pa.int64())]),
            *[pa.array(np.append(column, 0)) for column in counts],
            pa.array([*hashes, ""]),
            listed("pair", "pair"),
            listed("times_sum", "pair_count"),
        ],
        schema=pa.schema(FIELDS),
    )


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Blocks of aligned documents, as written and read back.

    ``byte_bpe`` is the path of a byte-level BPE in JSON (A), ``pieces`` that
    of a sentencepiece model (B); every worker must be able to read them.  Rows
    with ``is_total`` hold a block's different pairs and how many of its
    documents link each.  The others are the documents: numbers of tokens,
    groups and links, the hash of the groups, and the linked pairs (id of A
    times 2**32, plus id of B) with their links.  A text that is null, empty or
    not spelled exactly by both tokenizers has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_byte_bpe(byte_bpe), load_pieces(pieces)
        ids = range(max(len(t.tokens) for t in tokenizers))
        digits = pa.array([f"{n}{mark}".encode() for mark in ",|;" for n in ids], pa.large_binary())
        first = TaskContext.get().partitionId() << 32
        for number, chunk in enumerate(chunks(batches, limit=BLOCK_BYTES)):
            yield align_block(chunk, first + number, tokenizers, digits)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(docs.mapInArrow(run, BLOCKS), "aligned-blocks")


def score_alignment(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Every document with its numbers of tokens, groups and links, the hash of
    its groups, and how common its links are.

    A pair's count is the number of documents that link it.  ``n_best`` counts
    the links whose pair is the commonest of its A id, ties included;
    ``count_sum`` adds up the counts of all links.  Rows of equal or null ids
    are documents of their own.
    """
    blocks = align_tokens(docs, byte_bpe, pieces)
    asked = blocks.where("is_total").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("of"))
    asked = asked.select("block", F.col("of.pairs").alias("pair"), F.col("of.times").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select(F.col("block").alias("asking"), "pair").join(rated, "pair")

    def score(rows: pa.Table, totals: pa.Table) -> pa.Table:
        pairs = rows["pairs"].combine_chunks()
        at = pc.index_in(pc.list_flatten(pairs), value_set=totals["pair"].combine_chunks())
        row, times = pc.list_parent_indices(pairs).to_numpy(), pc.list_flatten(rows["times"].combine_chunks()).to_numpy()
        count, best = (totals[name].take(at).to_numpy() for name in ("count", "best"))
        # Whole numbers stay exact: no floating-point weights.
        sums = np.zeros((2, len(rows)), np.int64)
        for total, amount in zip(sums, (times * best, times * count)):
            np.add.at(total, row, amount)
        kept = rows.select(["doc_id", *COUNTS, "groups_sha256"])
        return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    columns = ", ".join(f"{name} long" for name in ["doc_id", *COUNTS])
    return (
        blocks.where("not is_total")
        .select("block", "doc_id", *COUNTS, "groups_sha256", "pairs", "times")
        .groupBy("block")
        .cogroup(answers.groupBy("asking"))
        .applyInArrow(score, f"{columns}, groups_sha256 string, n_best long, count_sum long")
    )
