"""Queries over a folder of corpus tables: each reads ``<tables>/<name>.parquet``
whole and returns the result of one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchledger.llm.alignment import score_alignment
from batchledger.llm.decontamination import score_contamination
from batchledger.llm.filter_audit import audit_filters
from batchledger.llm.fingerprints import changed_paragraphs, fingerprint, likeness, merkle_tree, with_next
from batchledger.llm.language import fit_languages, identify_languages
from batchledger.llm.lines import drop_repeated_lines
from batchledger.llm.mixing import mix_sources, number_places
from batchledger.llm.quality import fit_quality, score_quality
from batchledger.llm.repetition import judge_repetition
from batchledger.llm.sharding import shard_documents
from batchledger.llm.similarity import link_similar
from batchledger.llm.substrings import remove_repeats
from batchledger.llm.urls import judge_urls

TARGET_WEIGHTS = {"src0": 5, "src1": 3}


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of nearly equal bytes: one row for each document with its
    size, the CRC-32 of its text (0 for null), its shard and its slot there.
    Shards follow bytes, so ``grown_shard`` (a place that a ninth shard would
    leave alone) is null."""
    docs = table(spark, tables, "documents").select(
        "doc_id", "text", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32")
    )
    return shard_documents(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, tables: str, weights: dict[str | None, int] = TARGET_WEIGHTS, block_chars: int = 10_000
) -> DataFrame:
    """The place of each document in a mix of the sources by target weights;
    sources without one weigh 1."""
    docs = table(spark, tables, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, weights, block_chars).drop("text")
    return number_places(mixed).select("doc_id", "source", "block", "release", "deadline", "slot", "place")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(table(spark, tables, "pages").select("page_id", "url"))\
        .select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document is benchmark text, and whose: contaminated
    from five per cent of the words."""
    scores = score_contamination(
        table(spark, tables, "documents").select("doc_id", "text"), table(spark, tables, "benchmark")
    )
    return scores.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of words, symbols and repetition for each document, and whether
    the repetition rules keep it."""
    return judge_repetition(table(spark, tables, "documents"))


def learning_fold(folds: int) -> Column:
    """Remainder of the CRC-32 of doc_id, as text, by the number of folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document.  One fifth of the documents, by
    CRC-32 of the id, is held out of learning."""
    docs = table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(learning_fold(5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", (learning_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document; from 0.7 it is predicted good.  One
    quarter of the documents, by CRC-32 of the id, is held out of learning."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").where(learning_fold(4) != 2)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", (learning_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to nine tenths."""
    return link_similar(table(spark, tables, "documents"), size=3, percent=90)


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses and keeps when repeated strings of 400 bytes go.
    ``text`` is what remains, with U+FFFD where a cut broke a character."""
    cleaned = remove_repeats(table(spark, tables, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        F.col("n_bytes").cast("long"),
        lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def distinct_line_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats, exactly
    or but for one word."""
    return drop_repeated_lines(table(spark, tables, "documents")).select("doc_id", "text")


def text_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and of an edit of it, whose last third comes
    from the start of the next document (by falling doc_id), with the likeness
    of both to the document and the number of paragraphs the edit replaced."""
    docs = table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("tree", merkle_tree("text")), ["text", "tree"])
    n_chars = F.char_length("text")
    replaced = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - replaced), F.substring("next_text", F.lit(1), replaced))
    trees = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "tree", "next_tree")
    trees = trees.withColumn("edited_tree", merkle_tree("edited"))
    tree, edited_tree = F.col("tree"), F.col("edited_tree")
    return trees.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(tree).alias("fingerprint"),
        fingerprint(edited_tree).alias("edited_fingerprint"),
        likeness(tree, edited_tree).alias("near_edited"),
        likeness(tree, F.col("next_tree")).alias("near_next"),
        F.size(changed_paragraphs(tree, edited_tree)).cast("long").alias("n_changed"),
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, in all 120 orders."""
    return audit_filters(table(spark, tables, "documents"), table(spark, tables, "labels"))


def token_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in each document.  ``tokenizers``
    is the folder of their files, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return score_alignment(
        table(spark, tables, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
