"""Remove long byte strings that occur more than once in a corpus.

Equal strings are found by hash, not by a suffix array: an entry for every byte
would take many times the corpus.  Entries are kept for sampled positions only,
chosen by content: of the short strings inside each window of ``length`` bytes,
the one with the least hash.  Equal windows choose equally, so a repeat always
shows at sampled positions.

Each round hashes stretches of neighbouring windows twice: the bytes that all
their windows share, and all the bytes they span.  If the shared bytes are
unique, so is every window, and the stretch drops out; if the spanned bytes
repeat, so does every window, and the stretch is settled.  The rest is cut
into shorter stretches, whose windows share more bytes: hashes cover 100 bytes
first, and the whole length in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchledger.llm.fingerprints import let
from batchledger.llm.textbytes import Chunk, chunks, mix
from batchledger.session import materialize, settle

LENGTH = 400
SEED = 100
PIECE = 1 << 20
#: Windows in a stretch, round by round after the first.
ROUNDS = (32, 1)
_PLACE_BITS = np.uint64(21)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def stretches(chunk: Chunk, length: int, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first window, number of windows, distance from there to the seed,
    rank of the seed and rank of the whole, for each run of windows that chose
    the same seed."""
    sums = chunk.prefix_hash()
    last_start = np.repeat(chunk.offsets[1:] - length, np.diff(chunk.offsets))
    for begin in range(0, max(len(chunk.data) - length + 1, 0), PIECE):
        end = min(begin + PIECE, len(chunk.data) - length + 1)
        at = np.arange(begin, end + length - seed)
        seeds = chunk.span_hash(sums, at, at + seed)
        places = (at - begin).astype(np.uint64)
        chosen = sliding_least((seeds >> _PLACE_BITS << _PLACE_BITS) | places, length - seed + 1)
        chosen = (chosen & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        windows = np.flatnonzero(np.arange(begin, end) <= last_start[begin:end])
        if not len(windows):
            continue
        new = np.ones(len(windows), bool)
        new[1:] = (chosen[windows[1:]] != chosen[windows[:-1]]) | (np.diff(windows) != 1)
        first = windows[new]
        count = np.diff(np.append(np.flatnonzero(new), len(windows)))
        starts = first + begin
        whole = chunk.span_hash(sums, starts, starts + count + length - 1)
        # The seed's place in the stretch is part of the stretch's rank.
        lead = chosen[first] - first
        rows = np.searchsorted(chunk.offsets, starts, "right") - 1
        yield rows, starts - chunk.offsets[rows], count, lead, seeds[chosen[first]], whole ^ placed(lead)


def placed(lead: np.ndarray) -> np.ndarray:
    return mix(lead.astype(np.uint64) + np.uint64(1))


def cut_stretches(chunk: Chunk, width: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The same columns for the stretches asked of each row, cut at every
    ``width`` windows counted from their seed."""
    sums = chunk.prefix_hash()
    asked = chunk.batch.column(2)
    owners = np.repeat(np.arange(chunk.rows), asked.value_lengths().to_numpy())
    parts = asked.flatten()
    begins, counts, leads = (parts.field(n).to_numpy().astype(np.int64) for n in ("start", "count", "lead"))
    for at in range(0, len(owners), 4096):
        here = slice(at, at + 4096)
        begin, count, lead = begins[here], counts[here], leads[here]
        low = (lead - count + 1) // width
        many = lead // width - low + 1
        of = np.repeat(np.arange(len(many)), many)
        block = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
        farthest = np.minimum(block * width + width - 1, lead[of])
        nearest = np.maximum(block * width, lead[of] - count[of] + 1)
        rows = owners[here][of]
        seed_at = chunk.offsets[rows] + begin[of] + lead[of]
        shared = chunk.span_hash(sums, seed_at - block * width, seed_at - block * width - width + 1 + length)
        whole = chunk.span_hash(sums, seed_at - farthest, seed_at - nearest + length)
        start = begin[of] + lead[of] - farthest
        # Stretches are compared at equal distance from their seed only, until
        # they are single windows.
        if width > 1:
            shared, whole = shared ^ placed(block + LENGTH), whole ^ placed(farthest + LENGTH)
        yield rows, start, farthest - nearest + 1, farthest, shared, whole


def find_repeats(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """(doc_id, start, end): bytes covered by repeated strings of ``length``."""

    def ranks(width: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                found = stretches(chunk, length, seed) if width is None else cut_stretches(chunk, width, length)
                for rows, start, count, lead, shared, whole in found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            chunk.batch.column(0).take(pa.array(rows)),
                            pa.array(start),
                            pa.array(count.astype(np.int32)),
                            pa.array(lead.astype(np.int32)),
                            pa.array(shared.view(np.int64)),
                            pa.array(whole.view(np.int64)),
                        ],
                        ["doc_id", "start", "count", "lead", "shared", "whole"],
                    )

        return run

    schema = "doc_id long, start long, count int, lead int, shared long, whole long"

    def compare(texts: DataFrame, width: int | None) -> DataFrame:
        """The stretches that repeat and, marked ``cut``, those to cut further."""
        ranked = materialize(texts.mapInArrow(ranks(width), schema), "string-ranks")
        kinds = ranked.groupBy("shared", "whole").agg(F.count("*").alias("found"), F.min(F.struct("doc_id", "start", "count", "lead")).alias("one"))
        kinds = materialize(kinds, "string-kinds") if width != 1 else kinds
        repeated = ranked.join(kinds.where("found > 1").select("shared", "whole"), ["shared", "whole"], "left_semi")
        repeated = repeated.select("doc_id", "start", "count", "lead", F.lit(False).alias("cut"))
        if width == 1:
            return repeated
        # Of stretches that share bytes but differ as a whole, one of each
        # kind is cut: it may share some windows with the other kinds.
        mixed = kinds.groupBy("shared").agg(F.count("*").alias("kinds")).where("kinds > 1").select("shared")
        return repeated.unionByName(kinds.join(mixed, "shared", "left_semi").select("one.*", F.lit(True).alias("cut")))

    found = None
    texts = docs
    for width in (None, *ROUNDS):
        # The ranks take more disk than what they show, so they go before the
        # texts are shuffled again.
        compared = settle(docs.sparkSession, "string-stretches", lambda: compare(texts, width))
        settled = compared.where(~F.col("cut")).select("doc_id", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end"))
        found = settled if found is None else found.unionByName(settled)
        asked = compared.where("cut").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "lead")).alias("asked"))
        texts = docs.join(asked, "doc_id").select("doc_id", "text", "asked")
    return found


def merge_spans(spans: DataFrame) -> DataFrame:
    """Maximal runs of the bytes that the spans of each document cover, as one
    sorted array of (start, end)."""
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
    numbered = numbered.withColumn("run", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """(doc_id, ``removed``, ``kept``) of every document of (doc_id, text).

    ``removed`` lists the maximal runs (start, end) of UTF-8 bytes covered by a
    string of ``length`` bytes that also starts anywhere else, in the same text
    or another; every copy goes, the first too.  ``kept`` is what remains, as
    binary, since a cut may fall inside a character.  Null and short texts lose
    nothing; a null text counts as empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = settle(docs.sparkSession, "repeated-spans", lambda: merge_spans(find_repeats(docs, length, seed)))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    data = F.col("text").cast("binary")
    inner = let(
        data,
        lambda whole: F.transform(
            "removed",
            lambda span, n: F.substring(
                whole,
                F.when(n == 0, 1).otherwise(F.get("removed", n - 1)["end"] + 1).cast("int"),
                (span["start"] - F.when(n == 0, 0).otherwise(F.get("removed", n - 1)["end"])).cast("int"),
            ),
        ),
    )
    tail = F.substring(data, (F.element_at("removed", -1)["end"] + 1).cast("int"), F.octet_length("text"))
    # Joined as hexadecimal text: adding piece after piece would copy all before.
    joined = F.unhex(F.array_join(F.transform(inner, F.hex), ""))
    kept = F.when(F.size("removed") == 0, data).otherwise(F.concat(joined, tail))
    return docs.join(spans, "doc_id", "left").withColumn("removed", F.coalesce("removed", none)).select("doc_id", "removed", kept.alias("kept"), F.octet_length("text").alias("n_bytes"))
