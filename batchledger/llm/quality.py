"""Score the quality of texts with random-indexing word vectors and a small
neural network.

Every word owns a sparse random vector; a word's meaning is the sum of its
neighbours' random vectors over the whole corpus.  Words share a fixed number
of hashed rows, so the table has one size however large the corpus.  A text is
the average of its words' vectors and of the products of neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.llm.textbytes import Chunk, chunks

WORD_ROWS = 1 << 14
DIMENSIONS = 32
HIDDEN = 48
#: Labelled texts whose pooled vectors are sent to the driver for training.
SAMPLE_ROWS = 20000
_SHIFT = np.uint64(50)


def hashed_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = chunk.words()
    return chunk.span_hash(chunk.prefix_hash(lower=True), starts, ends), rows


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word row, the random vectors of the words beside it, summed."""
    sums = np.zeros(WORD_ROWS * DIMENSIONS)
    for chunk in chunks(batches):
        words, rows = hashed_words(chunk)
        beside = np.flatnonzero(rows[1:] == rows[:-1])
        for here, there in ((beside, beside + 1), (beside + 1, beside)):
            target = (words[here] >> _SHIFT).astype(np.int64) * DIMENSIONS
            for bits in (0, 8):  # two entries of a random vector, each plus or minus one
                own = words[there] >> np.uint64(bits)
                at = target + (own & np.uint64(DIMENSIONS - 1)).astype(np.int64)
                sign = 1.0 - 2.0 * ((own >> np.uint64(7)) & np.uint64(1)).astype(float)
                sums += np.bincount(at, sign, len(sums))
    table = sums.reshape(WORD_ROWS, DIMENSIONS)
    filled = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(filled), pa.array(list(table[filled]), pa.list_(pa.float64()))], ["word", "sums"]
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word rows, learned from every text of ``docs``."""
    parts = docs.select("text").mapInArrow(neighbour_sums, "word long, sums array<double>")
    totals = parts.groupBy("word").agg(F.array(*[F.sum(F.col("sums")[n]) for n in range(DIMENSIONS)]).alias("sums"))
    found = totals.toArrow()
    table = np.zeros((WORD_ROWS, DIMENSIONS))
    if found.num_rows:
        table[found["word"].to_numpy()] = np.stack(found["sums"].to_numpy())
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(chunk: Chunk, vectors: np.ndarray) -> np.ndarray:
    """One vector for each text; zeros for a text without words."""
    words, rows = hashed_words(chunk)
    of_word = vectors[(words >> _SHIFT).astype(np.int64)]
    pairs = np.zeros_like(of_word)
    pairs[1:] = of_word[1:] * of_word[:-1] * (rows[1:] == rows[:-1])[:, None]
    counts = chunk.per_row(rows)
    pooled = np.zeros((chunk.rows, 2 * DIMENSIONS), np.float32)
    filled = counts > 0
    begin = (np.cumsum(counts) - counts)[filled]
    if len(begin):
        for half, values in enumerate((of_word, pairs)):
            sums = np.add.reduceat(values, begin, axis=0)
            pooled[filled, half * DIMENSIONS : (half + 1) * DIMENSIONS] = sums / counts[filled, None]
    return pooled


@dataclass
class QualityModel:
    """Word vectors, the two layers, and the temperature of the probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ first + first_bias) @ second + second_bias

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def train(vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, epochs: int = 60) -> QualityModel:
    """Fit the network on four fifths of the rows and the temperature on the rest."""
    random = np.random.default_rng(7)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    wide = pooled.shape[1]
    layers = [random.normal(0, wide**-0.5, (wide, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(vectors, pooled[used].mean(0), pooled[used].std(0) + 1e-4, layers)
    inputs = (pooled - model.centre) / model.spread
    means, squares, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(used), max(len(used) // 128, 1)):
            hidden = np.tanh(inputs[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [inputs[rows].T @ back + 1e-5 * layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for n, slope in enumerate(slopes):
                means[n] = 0.9 * means[n] + 0.1 * slope
                squares[n] = 0.999 * squares[n] + 0.001 * slope**2
                layers[n] -= 0.003 * (means[n] / (1 - 0.9**step)) / (np.sqrt(squares[n] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = model.logits(pooled[held]), 2 * labels[held] - 1
        choices = np.geomspace(0.25, 8, 60)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn to score from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Word vectors come from all of ``docs``; the network from at most about
    ``sample_rows`` labelled texts, chosen by a hash of doc_id.  Null labels
    are left out.  Without labels every text scores one half.
    """
    vectors = fit_word_vectors(docs)
    usable = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    part = min(1.0, sample_rows / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < int(part * (1 << 30)))

    def pooled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = [row.tobytes() for row in pool(chunk, vectors)]
            yield pa.RecordBatch.from_arrays(
                [chunk.batch.column(1).cast(pa.int32()), chunk.batch.column(2), pa.array(rows, pa.binary())], ["quality", "place", "pooled"]
            )

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality", F.xxhash64("doc_id").alias("place"))
    rows = sample.mapInArrow(pooled_rows, "quality int, place long, pooled binary").toArrow()
    # A fixed order, so that the network does not depend on the partitions.
    rows = rows.sort_by([("place", "ascending"), ("quality", "ascending"), ("pooled", "ascending")])
    if not rows.num_rows:
        wide = 2 * DIMENSIONS
        return QualityModel(vectors, np.zeros(wide), np.ones(wide), [np.zeros((wide, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    pooled = np.frombuffer(b"".join(rows["pooled"].to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
    return train(vectors, pooled.astype(float), rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score``, the probability (0 to 1) that a text is good; null
    and empty texts score as texts without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            found = model.probability(pool(chunk, model.vectors)).astype(float)
            yield pa.RecordBatch.from_arrays([chunk.batch.column(0), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
