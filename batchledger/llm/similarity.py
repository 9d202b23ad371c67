"""Exact similarity join of documents on sets of word shingles.

Two documents can only reach the threshold if the rarest few of their shingles
meet, so only those are joined; of shingles that bring together the same
documents, one is enough.  Documents that meet are compared by a histogram of
their sets; those that may be similar, directly or through others, form a
neighbourhood.  A neighbourhood's full sets then move to one
task, once each, and are linked exactly.

Both steps compare documents as a token-group matrix: similar ones form small
groups, each group keeps the union of its members' tokens as a histogram, and
a document opens a group only if the union could hold enough of it.  Both return
links that span each cluster, not all pairs, so results grow with the
documents, whatever the size of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchledger.llm.components import connect
from batchledger.llm.textbytes import Chunk, chunks, mix, ngram_hash
from batchledger.session import materialize, settle

SKETCH = 1 << 20
_SLOTS = 64
#: Cells of a set's histogram, one byte each.
CELLS = 512
GROUP = 32
#: Documents of one shingle that meet in one task; more are split into parts
#: that meet pairwise.
PART = 1 << 15
#: Shingles that are compared in one task; larger neighbourhoods are split.
CELL = 1 << 22
_TOP = np.uint64(44)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query when it ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word runs of each text, their rows, and the word hashes
    (padded so that each run finds its words).  A text with fewer words than
    ``size``, but not none, is one run."""
    starts, ends, rows = chunk.words()
    words = chunk.span_hash(chunk.prefix_hash(lower=True), starts, ends)
    whole = np.flatnonzero(rows[size - 1 :] == rows[: max(len(rows) - size + 1, 0)]) if len(rows) >= size else rows[:0]
    runs, owners = ngram_hash(words, size)[whole], rows[whole]
    counts = chunk.per_row(rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = (np.cumsum(counts) - counts)[short]
    if len(short):
        alone = np.array([ngram_hash(words[a : a + n], n)[0] ^ np.uint64(n) for a, n in zip(first, counts[short])], np.uint64)
        runs, owners, whole = np.append(runs, alone), np.append(owners, short), np.append(whole, first)
    return runs, owners, np.stack([words[np.minimum(whole + k, len(words) - 1)] for k in range(size)]) if len(words) else np.zeros((size, 0), np.uint64)


def count_tokens(docs: DataFrame, size: int) -> np.ndarray:
    """Hashed counts over the whole corpus: words in row 0, shingles in row 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SKETCH), np.int64)
        for chunk in chunks(batches):
            runs, _, words = shingles(chunk, size)
            for row, tokens in enumerate((words[0], runs)):
                totals[row] += np.bincount((tokens >> _TOP).astype(np.int64), minlength=SKETCH)
        yield from parts(totals)

    def parts(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
        cut = totals.reshape(_SLOTS, -1)
        for slot in np.flatnonzero(cut.any(1)):
            yield pa.RecordBatch.from_pydict({"slot": [int(slot)], "counts": [cut[slot].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, counts in zip(batch["slot"].to_pylist(), batch["counts"].to_pylist()):
                totals[slot] = totals.get(slot, 0) + np.frombuffer(counts, np.int64)
        for slot, counts in totals.items():
            yield pa.RecordBatch.from_pydict({"slot": [slot], "counts": [counts.tobytes()]})

    schema = "slot long, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition(_SLOTS // 4, "slot").mapInArrow(merge, schema)
    totals = np.zeros((_SLOTS, 2 * SKETCH // _SLOTS), np.int64)
    for slot, counts in merged.collect():
        totals[slot] = np.frombuffer(counts, np.int64)
    return totals.reshape(2, SKETCH)


def histograms(runs: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each row, the number of its shingles in each cell, up to 255.

    The distance of two histograms is at most the number of shingles in which
    the sets differ.
    """
    at = rows * CELLS + (runs % np.uint64(CELLS)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=count * CELLS), 255).astype(np.uint8).reshape(count, CELLS)


def describe_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row for each document: ``n`` shingles, the set's 128-bit name
    (``name_a``, ``name_b``), a histogram and the ``rarest`` shingles to join on."""
    totals = count_tokens(docs, size)
    all_words = max(int(totals[0].sum()), 1)
    # Expected rarity from the words' shares, in steps; shingles far more
    # frequent than their sketch cell should be come last.
    word_share = np.log(np.maximum(totals[0], 1) / all_words).astype(np.float32)
    crowded = 4 * max(totals[1].mean(), 1)
    shingle_rank = np.where(totals[1] > crowded, 32768 + np.log(np.maximum(totals[1], 1)) * 1000, 0).astype(np.uint64)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            runs, rows, words = shingles(chunk, size)
            share = sum(word_share[(w >> _TOP).astype(np.int64)] for w in words)
            rank = np.clip(32767 + share * (32767 / (25 * size)), 0, 32767).astype(np.uint64)
            rank = np.maximum(rank, np.minimum(shingle_rank[(runs >> _TOP).astype(np.int64)], np.uint64(65535)))
            order = np.argsort((rows.astype(np.uint64) << np.uint64(48)) | (rank << np.uint64(32)) | (runs >> np.uint64(32)))
            runs, rows = runs[order], rows[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
            runs, rows = runs[new], rows[new]
            n = chunk.per_row(rows)
            begin = np.cumsum(n) - n
            filled = n > 0
            names = np.zeros((2, chunk.rows), np.uint64)
            if filled.any():
                for k in range(2):
                    names[k, filled] = np.add.reduceat(mix(runs + np.uint64(k + 1)), begin[filled])
            cells = histograms(runs, rows, chunk.rows)
            prefix = np.where(filled, n + (-percent * n // 100) + 1, 0)
            kept = np.arange(len(runs)) - begin[rows] < prefix[rows]
            rarest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefix)), pa.int32()), pa.array(runs[kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [chunk.batch.column(0), pa.array(n), *[pa.array(x.view(np.int64)) for x in names], pa.array([row.tobytes() for row in cells], pa.binary()), rarest],
                ["doc_id", "n", "name_a", "name_b", "cells", "rarest"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, name_a long, name_b long, cells binary, rarest array<long>"
    )


class Matrix:
    """Documents that may be similar: their set sizes, histograms and, where
    they are known, full sets (``tokens``, one after the other)."""

    def __init__(self, sizes: np.ndarray, cells: np.ndarray, percent: int, tokens: np.ndarray | None = None):
        self.sizes, self.cells, self.percent = sizes, cells, percent
        if tokens is not None:
            kinds, self.tokens = np.unique(tokens, return_inverse=True)
            self.starts = np.cumsum(sizes) - sizes
            self.held = np.zeros(len(kinds), bool)
        self.exact = tokens is not None

    def may_link(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs do sizes and histograms leave possible?"""
        a, b = self.sizes[left], self.sizes[right]
        fits = 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
        at = np.flatnonzero(fits)
        if len(at):
            x, y = (self.cells[end[at] if len(end) > 1 else end] for end in (left, right))
            differ = (np.maximum(x, y) - np.minimum(x, y)).sum(1, dtype=np.int64)
            fits[at] = (100 + self.percent) * differ <= (100 - self.percent) * (a + b)[at]
        return fits

    def partners(self, one: int, waiting: np.ndarray) -> np.ndarray:
        """The waiting documents that ``one`` is linked with."""
        own = self.cells[one]
        missing = (np.maximum(self.unions, own) - self.unions).sum(1, dtype=np.int64)
        opened = np.flatnonzero(100 * missing <= (100 - self.percent) * self.sizes[one])
        places = (opened[:, None] * GROUP + np.arange(GROUP)).ravel()
        others = self.order[places[places < len(self.order)]]
        others = others[waiting[others]]
        others = others[self.may_link(np.array([one]), others)]
        if not self.exact or not len(others):
            return others
        tokens = self.tokens[self.starts[one] : self.starts[one] + self.sizes[one]]
        counts = self.sizes[others]
        begins = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.starts[others] - begins, counts)
        self.held[tokens] = True
        shared = np.add.reduceat(self.held[self.tokens[at]], begins, dtype=np.int64)
        self.held[tokens] = False
        return others[100 * shared >= self.percent * (self.sizes[one] + counts - shared)]

    def span(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect all documents that links lead to, if those of
        equal label are connected already.

        From one document after the other, links lead only to labels not
        reached yet, so a cluster in which all are alike costs one step.
        """
        # Similar documents have similar sizes and first cells, so they sort
        # into the same groups.
        self.order = np.lexsort((*self.cells.T[:8], self.sizes))
        self.unions = np.maximum.reduceat(self.cells[self.order], np.arange(0, len(self.cells), GROUP))
        _, labels, count = np.unique(labels, return_inverse=True, return_counts=True)
        members = np.argsort(labels, kind="stable")
        first = np.cumsum(count) - count
        waiting = np.ones(len(labels), bool)
        left, right = [], []
        for label in np.argsort(-count, kind="stable"):
            reached = [label] if waiting[members[first[label]]] else []
            waiting[members[first[label] : first[label] + count[label]]] = False
            while reached:
                here = reached.pop()
                for one in members[first[here] : first[here] + count[here]]:
                    if not waiting.any():
                        return np.array(left, np.int64), np.array(right, np.int64)
                    found = self.partners(one, waiting)
                    for other, new in zip(found.tolist(), labels[found].tolist()):
                        if waiting[other]:
                            waiting[members[first[new] : first[new] + count[new]]] = False
                            reached.append(new)
                            left.append(one)
                            right.append(other)
        return np.array(left, np.int64), np.array(right, np.int64)


def stars(left: np.ndarray, right: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from the documents that pairs connect to the first of each cluster."""
    first = np.arange(count)
    while len(left):
        least = np.minimum(first[left], first[right])
        np.minimum.at(first, first[left], least)
        np.minimum.at(first, first[right], least)
        while (first != first[first]).any():
            first = first[first]
        apart = first[left] != first[right]
        left, right = left[apart], right[apart]
    others = np.flatnonzero(first != np.arange(count))
    return first[others], others


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``keys``, with the first
    row of each group."""

    def firsts(table: pa.Table) -> np.ndarray:
        columns = [table[key].to_numpy() for key in keys]
        return np.append(0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], 0)) + 1)

    def key_of(batch: pa.RecordBatch, row: int) -> list[int]:
        return [batch[key][row].as_py() for key in keys]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and key_of(held[0], -1) != key_of(batch, -1):
            # The last group may go on; all before it are complete.
            last = int(firsts(pa.Table.from_batches([batch]))[-1])
            whole = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield whole, firsts(whole)
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        whole = pa.Table.from_batches(held)
        yield whole, firsts(whole)


def find_neighbours(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all documents which histograms leave possible.

    ``meetings`` has rows (token, part, doc_id, n, cells).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["token", "part"]):
            ids, sizes = table["doc_id"].to_numpy(), table["n"].to_numpy()
            cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint8).reshape(-1, CELLS)
            lengths = np.diff(np.append(starts, len(ids)))
            group = np.repeat(np.arange(len(starts)), lengths)
            kinds, docs = np.unique(ids, return_inverse=True)
            all_rows = Matrix(sizes, cells, percent)
            found = []
            # Small meetings side by side: all pairs, by their distance.
            left, lag = np.flatnonzero((lengths <= 2 * GROUP)[group]), 1
            while len(left := left[left + lag < len(ids)]) and len(left := left[group[left] == group[left + lag]]):
                fits = all_rows.may_link(left, left + lag)
                found.append((docs[left[fits]], docs[left[fits] + lag]))
                lag += 1
            for n in np.flatnonzero(lengths > 2 * GROUP):
                here = slice(starts[n], starts[n] + lengths[n])
                spanned = Matrix(sizes[here], cells[here], percent).span(np.arange(lengths[n]))
                found.append(tuple(docs[here][end] for end in spanned))
            ends = [np.concatenate(end) for end in zip(*found)] if found else [docs[:0], docs[:0]]
            yield pa.RecordBatch.from_arrays([pa.array(kinds[end]) for end in stars(*ends, len(kinds))], ["a", "b"])

    order = ["token", "part"]
    return meetings.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long").distinct()


def link_cells(cells: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each cell.

    ``cells`` has rows (doc_id, area, cell, label); a document may lie in many
    cells, and those of equal label are connected already.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            runs, rows, _ = shingles(chunk, size)
            order = np.lexsort((runs, rows))
            runs, rows = runs[order], rows[order]
            new = np.ones(len(runs), bool)
            new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
            ends = np.append(0, np.cumsum(chunk.per_row(rows[new])))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(runs[new].view(np.int64)))
            kept = chunk.batch.select(["doc_id", "area", "cell", "label"])
            yield pa.RecordBatch.from_arrays([*kept.columns, tokens], [*kept.schema.names, "tokens"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["area", "cell"]):
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                here = table.slice(start, end - start).combine_chunks()
                ids, labels = here["doc_id"].to_numpy(), here["label"].to_numpy()
                lists = here["tokens"].chunk(0)
                sizes, tokens = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy().view(np.uint64)
                cells = histograms(tokens, np.repeat(np.arange(len(ids)), sizes), len(ids))
                left, right = Matrix(sizes, cells, percent, tokens).span(labels)
                yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["a", "b"])

    schema = "doc_id long, area long, cell long, label long"
    moved = docs.join(cells, "doc_id").select("text", "doc_id", "area", "cell", "label").mapInArrow(sets, f"{schema}, tokens array<long>")
    order = ["area", "cell"]
    return moved.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")


def link_large(areas: DataFrame, links: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The links between the parts of neighbourhoods too large for one task.

    Each part is linked within already.  First one document from the largest
    cluster of each part is compared with those of the others, which nearly
    always joins these clusters.  What lies outside the largest cluster of the
    whole is then compared with everything; the rest need not be.
    """

    def labelled(known: DataFrame) -> DataFrame:
        known = known.withColumnsRenamed({"id": "doc_id", "component": "label"})
        return areas.join(known, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))

    rows = materialize(labelled(connect(links)), "large-areas")
    largest = rows.groupBy("area", "part", "label").agg(F.count("*").alias("held"), F.min("doc_id").alias("doc_id"))
    speakers = largest.groupBy("area", "part").agg(F.max_by("doc_id", F.struct("held", "label")).alias("doc_id"))
    speakers = speakers.select("doc_id", "area", F.lit(0).cast("long").alias("cell"), F.col("doc_id").alias("label"))
    links = materialize(links.unionByName(link_cells(speakers, docs, size, percent)), "large-links")

    rows = materialize(labelled(connect(links)), "large-areas")
    whole = rows.groupBy("area", "label").agg(F.count("*").alias("held"))
    whole = whole.groupBy("area").agg(F.max_by("label", F.struct("held", "label")).alias("main"))
    rows = rows.join(whole, "area").withColumn("outside", F.col("label") != F.col("main"))
    others = rows.where("outside").groupBy("area").agg(F.sum("n").alias("other_n"))
    rows = rows.join(others, "area").withColumn("sides", F.ceil(F.col("other_n") / CELL).cast("long"))
    side = F.pmod(F.xxhash64("doc_id"), F.col("sides"))
    # Cells are pairs of parts: one of the main cluster and one of the others,
    # or two of the others, whose numbers come after those of the main parts.
    every = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    pair = lambda a, b: a * (F.col("parts") + F.col("sides")) + b
    of_main = F.transform(every(F.col("sides")), lambda k: pair(F.col("part"), F.col("parts") + k))
    of_others = F.concat(
        F.transform(every(F.col("parts")), lambda k: pair(k, F.col("parts") + side)),
        F.transform(every(F.col("sides")), lambda k: pair(F.col("parts") + F.least(k, side), F.col("parts") + F.greatest(k, side))),
    )
    cells = rows.select("doc_id", "area", F.explode(F.when(F.col("outside"), of_others).otherwise(of_main)).alias("cell"), "label")
    return links.unionByName(link_cells(cells, docs, size, percent))


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when their sets of ``size``-word shingles (split at
    ASCII white space, A-Z lower-cased) have a Jaccard similarity of at least
    ``percent`` %; the component is the smallest doc_id that links lead to.
    Texts without words, null ones included, have no shingles and no links.
    ``doc_id`` is a long; equal ids count as one document.
    """
    spark = docs.sparkSession
    with brief_shuffles(spark):
        return settle(spark, "similar", lambda: _link(docs, size, percent))


def _link(docs: DataFrame, size: int, percent: int) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(describe_sets(docs, size, percent), "shingle-sets")
    name = ["n", "name_a", "name_b"]
    firsts = materialize(sets.where("n > 0").groupBy(*name).agg(F.min("doc_id").alias("first")), "distinct-sets")

    alone = sets.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    tokens = materialize(alone.select("doc_id", F.explode("rarest").alias("token")), "rare-shingles")
    # Shingles of one passage bring together the same documents; the least
    # of them stands for all.
    who = [F.bit_xor(F.xxhash64(F.lit(k), "doc_id")).alias(f"who_{k}") for k in range(2)]
    met = tokens.groupBy("token").agg(F.count("*").alias("met"), *who).where("met > 1")
    often = met.groupBy("met", "who_0", "who_1").agg(F.min("token").alias("token")).select("token", "met")
    parts = F.ceil(F.col("met") / PART).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    pairwise = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.least(k, own) * parts + F.greatest(k, own))
    meetings = tokens.join(often, "token").select("token", "doc_id", F.explode(pairwise).alias("part"))
    meetings = meetings.join(alone.select("doc_id", "n", "cells"), "doc_id")

    areas = connect(find_neighbours(meetings, percent)).select(F.col("id").alias("doc_id"), F.col("component").alias("area"))
    areas = areas.join(alone.select("doc_id", "n"), "doc_id")
    shares = areas.groupBy("area").agg(F.ceil(F.sum("n") / CELL).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    areas = materialize(areas.join(shares, "area").select("doc_id", "n", "area", "parts", part.alias("part")), "areas")
    cells = areas.select("doc_id", "area", F.col("part").alias("cell"), F.col("doc_id").alias("label"))
    links = materialize(link_cells(cells, docs, size, percent), "similar-links")
    large = areas.where("parts > 1")
    if not large.isEmpty():
        links = link_large(large, links, docs, size, percent)
    known = connect(links)
    classes = firsts.join(known, firsts["first"] == known["id"], "left").select(*name, F.coalesce("component", "first").alias("component_id"))
    return sets.select("doc_id", *name).join(classes, name, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
