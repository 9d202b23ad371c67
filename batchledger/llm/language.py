"""Language identification by nearest centroid.

A text becomes a vector of hashed byte n-grams, weighted by how few texts hold
them and scaled to length one.  Each language is a few centroids, found by
clustering its labelled vectors; the closest centroid by cosine decides, and
texts too far from all of them are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.llm.textbytes import Chunk, chunks, mix

DIMENSIONS = 2048
SIZES = (1, 2, 3)
CENTROIDS = 4
#: Labelled texts that are sent to the driver to place the centroids.
SAMPLE_ROWS = 4000
#: Texts of each language that the sample should hold at least.
LEAST_ROWS = 8
#: A long text whose best cosine is below this quantile of its language's
#: sample, times the margin, is rejected.  Short texts have lower cosines, so
#: the limit falls: to seven tenths of it at ``SHORT_BYTES``.
REJECT_QUANTILE = 0.01
REJECT_MARGIN = 0.75
SHORT_BYTES = 170
UNDETERMINED = "und"
_CHUNK = {"limit": 1 << 18, "most_rows": 512}
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)
_FOLD[:65] = 32
_FOLD[[91, 92, 93, 94, 95, 96, 123, 124, 125, 126, 127]] = 32


def ngram_counts(chunk: Chunk) -> np.ndarray:
    """Damped counts of hashed n-grams, a row for each text.  Digits, marks and
    white space count as blanks and A-Z as a-z."""
    code = _FOLD[chunk.data]
    size = len(code)
    rows = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
    counts = np.zeros(chunk.rows * DIMENSIONS)
    gram = np.zeros(size, np.uint64)
    for n in range(1, max(SIZES) + 1):
        keep = size - n + 1
        if keep <= 0:
            break
        gram = gram[:keep] * np.uint64(256) + code[n - 1 :]
        letters = (rows[:keep] == rows[n - 1 :]) & (gram != np.uint64(32 * sum(256**i for i in range(n))))
        at = mix(gram[letters] + np.uint64(n << 32)) % np.uint64(DIMENSIONS)
        counts += np.bincount(rows[:keep][letters] * DIMENSIONS + at.astype(np.int64), minlength=len(counts))
    return np.sqrt(counts).reshape(chunk.rows, DIMENSIONS).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started far apart."""
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        moved = [vectors[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))]
        centres = unit(np.array(moved))
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the dimensions, and the centroids with their languages."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of each text and the cosine to it."""
        cosines = unit(counts * self.weights) @ self.centroids.T
        nearest = cosines.argmax(1)
        return nearest, np.clip(cosines[np.arange(len(nearest)), nearest], 0, 1)


def text_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each dimension occurs."""
    found, texts = np.zeros(DIMENSIONS, np.int64), 0
    for chunk in chunks(batches, **_CHUNK):
        found += (ngram_counts(chunk) > 0).sum(0)
        texts += chunk.rows
    yield pa.RecordBatch.from_pydict({"at": np.arange(-1, DIMENSIONS), "found": np.append(texts, found)})


def count_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, **_CHUNK):
        counts = ngram_counts(chunk)
        yield pa.RecordBatch.from_arrays(
            [*chunk.batch.columns[1:], pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "place", "vector"]
        )


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language or
    a letter are left out.  None if nothing remains.

    How many texts hold each n-gram is counted over all rows.  The centroids
    come from about ``sample_rows`` rows, shared among the languages but at
    least ``LEAST_ROWS`` of each, chosen by a hash of doc_id.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter("text")).select("text", "lang", "doc_id")
    totals = rows.select("text").mapInArrow(text_frequency, "at long, found long").groupBy("at").agg(F.sum("found"))
    totals = dict(tuple(r) for r in totals.collect())
    if not totals.get(-1):
        return None
    found = np.array([totals[n] for n in range(DIMENSIONS)])
    weights = (np.log((1 + totals[-1]) / (1 + found)) + 0.1).astype(np.float32)
    sizes = dict(tuple(r) for r in rows.groupBy("lang").count().collect())
    share = max(sample_rows / len(sizes), LEAST_ROWS)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30))
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, share / n) * (1 << 30)))])
    sample = rows.where(chance < F.element_at(limits, F.col("lang"))).select("text", "lang", chance.alias("place"))
    taken = sample.mapInArrow(count_vectors, "lang string, place long, vector binary").toArrow()
    if not taken.num_rows:
        return None
    # A fixed order, so that the centroids do not depend on the partitions.
    taken = taken.sort_by([("place", "ascending"), ("vector", "ascending")])
    languages = np.array(taken["lang"].to_pylist())
    vectors = np.frombuffer(b"".join(taken["vector"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    vectors = unit(vectors * weights)
    centroids, names, least = [], [], []
    for language in sorted(set(languages)):
        own = vectors[languages == language]
        centres = cluster(own, CENTROIDS)
        centroids.append(centres)
        names += [language] * len(centres)
        least += [np.quantile((own @ centres.T).max(1), REJECT_QUANTILE) * REJECT_MARGIN] * len(centres)
    return LanguageModel(weights, np.vstack(centroids), names, np.array(least))


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts in other scripts or in random letters are rejected; those of a
    language close to a learned one are mostly taken for it.  A null text or one
    without a letter, and every text if there is no model, is undetermined
    (``und``, score 0) and rejected.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, **_CHUNK):
            nearest, score = model.predict(ngram_counts(chunk))
            size = np.diff(chunk.offsets)
            limit = model.least[nearest] * np.sqrt(size / (size + SHORT_BYTES))
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.batch.column(0),
                    pa.array(np.array(model.languages, object)[nearest], pa.string()),
                    pa.array(score.astype(float)),
                    pa.array(score < limit),
                    chunk.batch.column(2),
                ],
                ["doc_id", "lang_pred", "score", "rejected", "known"],
            )

    rows = docs.select("doc_id", "text", has_letter("text").alias("known"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        guessed = rows.select("doc_id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"), F.lit(False).alias("known"))
    else:
        guessed = rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean, known boolean")
    return guessed.select(
        "doc_id",
        F.when(F.col("known"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("known"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("rejected") | ~F.col("known")).alias("rejected"),
    )
