"""Drop lines that an earlier line of the corpus repeats, exactly or with one
word added, left out or replaced.  At least three words must stay as they are;
of shorter lines, one word is too much for the rest to say the same.

Lines within one edit share a variant: each emits its text with every single
word left out, as hashed keys, and equal keys meet.  A replaced word shows as
equal variants with the same place left out, an added word as one line's
variant that equals the other line.  Only lines that share half of their words
with another line can be that close, so only those emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.llm.fingerprints import let
from batchledger.llm.textbytes import _BASE, _INVERSE, Chunk, chunks, mix, powers
from batchledger.session import materialize

SAME_WORDS = 3
# White space beyond ASCII, as Unicode defines it.
WIDE_SPACES = "\u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
WHOLE, SHORTENED, GAPPED = 0, 1, 2


class Lines:
    """The lines of a chunk that have at least ``least`` words."""

    def __init__(self, chunk: Chunk, least: int):
        starts, ends, rows = chunk.words()
        breaks = np.concatenate([[0], np.cumsum(chunk.data == 10)])
        line = breaks[starts] - breaks[chunk.offsets[rows]]
        new = np.ones(len(starts), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (line[1:] != line[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(starts)))
        long = count >= least
        self.first, self.count = first[long], count[long]
        self.rows, self.line = rows[self.first], line[self.first]
        words = chunk.span_hash(chunk.prefix_hash(), starts, ends)
        power = powers(_BASE, len(words))
        self.sums = [np.append(np.uint64(0), np.cumsum(w * power)) for w in (words, mix(words))]

    def span(self, first: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words from ``first`` to ``end``."""
        sums = self.sums[which]
        return (sums[end] - sums[first]) * powers(_INVERSE, len(sums))[first]

    def halves(self, chosen: np.ndarray) -> np.ndarray:
        """Keys of each chosen line of which any line within one edit shares
        one: its first and its last words, half as many as the shorter line has."""
        first, count = self.first[chosen], self.count[chosen]
        end = first + count
        keys = []
        for half in (count // 2, (count - 1) // 2):
            size = mix(half.astype(np.uint64))
            keys += [mix(self.span(first, first + half) + size), mix(self.span(end - half, end) ^ size)]
        return np.stack(keys, 1)

    def variants(self, chosen: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
        """Line index, kind, key and second hash of the whole and of each
        variant of at least ``least`` words of the chosen lines."""
        first, count = self.first[chosen], self.count[chosen]
        gaps = np.where(count > least, count, 0)
        of = np.repeat(np.arange(len(chosen)), gaps)
        place = np.arange(len(of)) - np.repeat(np.cumsum(gaps) - gaps, gaps)
        begin, end, gap = first[of], (first + count)[of], first[of] + place
        step = powers(_BASE, int(count.max(initial=0)) + 1)[place]
        whole = [mix(self.span(first, first + count, k)) for k in (0, 1)]
        short = [mix(self.span(begin, gap, k) + self.span(gap + 1, end, k) * step) for k in (0, 1)]
        gapped = mix(short[0] ^ mix(place.astype(np.uint64) + np.uint64(1)))
        kinds = np.repeat([WHOLE, SHORTENED, GAPPED], [len(chosen), len(of), len(of)])
        return (
            np.concatenate([chosen, chosen[of], chosen[of]]),
            kinds,
            np.concatenate([whole[0], short[0], gapped]),
            np.concatenate([whole[1], short[1], short[1]]),
        )


def list_lines(docs: DataFrame, least: int) -> DataFrame:
    """Every line that holds a word, with its hash and, from ``least`` words,
    its half keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lines = Lines(chunk, 1)
            whole = mix(lines.span(lines.first, lines.first + lines.count))
            long = lines.count >= least
            halves = lines.halves(long).view(np.int64)
            ends = np.append(0, np.cumsum(long) * 4)
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.batch.column(0).take(pa.array(lines.rows)),
                    pa.array(lines.line.astype(np.int32)),
                    pa.array(whole.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(halves.ravel())),
                ],
                ["doc_id", "line", "whole", "halves"],
            )

    return docs.mapInArrow(run, "doc_id long, line int, whole long, halves array<long>")


def list_variants(asked: DataFrame, least: int) -> DataFrame:
    """Variants of the lines that each row (doc_id, text, lines) asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            lines = Lines(chunk, least)
            wanted = chunk.batch.column(2)
            rows = np.repeat(np.arange(chunk.rows), wanted.value_lengths().to_numpy())
            place = lambda row, line: row.astype(np.int64) << 32 | line
            chosen = np.flatnonzero(np.isin(place(lines.rows, lines.line), place(rows, wanted.flatten().to_numpy())))
            for at in range(0, len(chosen), 2048):
                index, kinds, keys, checks = lines.variants(chosen[at : at + 2048], least)
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk.batch.column(0).take(pa.array(lines.rows[index])),
                        pa.array(lines.line[index].astype(np.int32)),
                        pa.array(kinds.astype(np.int32)),
                        pa.array(keys.view(np.int64)),
                        pa.array(checks.view(np.int64)),
                    ],
                    ["doc_id", "line", "kind", "key", "check"],
                )

    return asked.select("doc_id", "text", "lines").mapInArrow(run, "doc_id long, line int, kind int, key long, check long")


def find_repeated_lines(docs: DataFrame, same_words: int = SAME_WORDS) -> DataFrame:
    """(doc_id, line, edited) of every line to drop; lines count from 0.

    A line goes if an equal line, or one within one word's edit, stands earlier
    in the corpus, by doc_id and line.  Words are split at white space of any
    kind; lines without a word always stay, and an edit must leave at least
    ``same_words`` words as they are.  ``edited`` is true where the first line
    of its text goes for a near one.
    """
    text = F.translate("text", WIDE_SPACES, " " * len(WIDE_SPACES))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    lines = materialize(list_lines(docs, same_words), "corpus-lines")
    here = F.struct("doc_id", "line")
    firsts = lines.groupBy("whole").agg(F.min(F.struct("doc_id", "line", "halves")).alias("first"))
    firsts = materialize(firsts.select("whole", "first.*"), "distinct-lines")

    halves = firsts.select("doc_id", "line", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("found")).where("found > 1").select("half")
    close = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    variants = materialize(list_variants(docs.join(close, "doc_id"), same_words), "line-variants")

    def earliest(kind: int) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct("doc_id", "line", "check")))

    met = variants.groupBy("key").agg(
        F.count("*").alias("found"), *[earliest(k).alias(f"of_{k}") for k in (WHOLE, SHORTENED, GAPPED)]
    )
    other = F.when(F.col("kind") == WHOLE, F.col(f"of_{SHORTENED}")).when(F.col("kind") == SHORTENED, F.col(f"of_{WHOLE}"))
    near = (
        variants.join(met.where("found > 1").drop("found"), "key")
        .withColumn("other", other.otherwise(F.col(f"of_{GAPPED}")))
        # The second hash confirms that the texts are one edit apart.
        .where((F.col("other.check") == F.col("check")) & (F.struct("other.doc_id", "other.line") < here))
        .select("doc_id", "line")
        .distinct()
        .withColumn("edited", F.lit(True))
    )
    known = firsts.select("whole", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"))
    near = near.withColumnsRenamed({"doc_id": "first_doc", "line": "first_line"})
    known = materialize(known.join(near, ["first_doc", "first_line"], "left"), "judged-lines")
    first = (F.col("doc_id") == F.col("first_doc")) & (F.col("line") == F.col("first_line"))
    return (
        lines.drop("halves")
        .join(known, "whole")
        .where(~first | F.col("edited").isNotNull())
        .select("doc_id", "line", (first & F.col("edited").isNotNull()).alias("edited"))
    )


def drop_repeated_lines(docs: DataFrame, same_words: int = SAME_WORDS) -> DataFrame:
    """(doc_id, n_lines, n_repeated, n_edited, text) of every document, the
    text without its repeated lines.  A null text stays null, with no lines."""
    gone = find_repeated_lines(docs, same_words).groupBy("doc_id").agg(
        F.collect_set("line").alias("gone"), F.count_if("edited").alias("n_edited")
    )
    lines = F.split("text", "\n")
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    stay = F.array_except(every, F.col("gone").cast("array<int>"))
    kept = F.array_join(let(lines, lambda held: F.transform(stay, lambda n: F.get(held, n))), "\n")
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(gone, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_repeated"),
            F.coalesce("n_edited", F.lit(0)).alias("n_edited"),
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        )
    )
