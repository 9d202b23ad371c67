"""From raw documents to training shards, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns a DataFrame; :func:`run` writes each result
as Parquet and reads it back for the next stage.

Decisions are made by doc_id.  A document without one cannot be judged and
stays; rows of equal doc_id count as one document and stay or go together.
Nulls in other columns are kept, and so are columns that the stages do not
know.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchledger.llm.decontamination import score_contamination
from batchledger.llm.language import fit_languages, identify_languages
from batchledger.llm.mixing import mix_sources
from batchledger.llm.sharding import shard_documents
from batchledger.llm.similarity import link_similar
from batchledger.session import materialize


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``rejected``."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop texts that are like no language of the labelled documents; null
    texts and texts without letters go too."""
    judged = identify_languages(docs, fit_languages(docs))
    return without(docs, judged.where("rejected"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies
    (five-word shingles, similarity from 0.8)."""
    linked = link_similar(docs, size=5, percent=80)
    return without(docs, linked.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents of which at least five per cent is benchmark text."""
    benchmark = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    scores = score_contamination(docs, benchmark)
    return without(docs, scores.where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put all documents in the order of the source mix: file after file, row
    after row, each source keeps to its target weight."""
    mixed = mix_sources(docs)
    order = ["slot", "doc_id"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def reading_order() -> Column:
    """Place of a row in a written table: the task that wrote it, then the file
    of that task, then the row."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
    file = F.shiftleft(number(r"part-(\d+)"), 12).bitwiseOR(F.coalesce(number(r"-c(\d+)\."), F.lit(0)))
    return F.shiftleft(file, 32).bitwiseOR(F.col("_metadata.row_index"))


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the mix into eight shards of nearly equal bytes.  Shards are
    stretches of the mix, so each keeps its weights, and its slots follow the
    order of the mix.  The order is that of the files, so documents that come
    from none are written first."""
    docs = docs if docs.inputFiles() else materialize(docs, "mix")
    return shard_documents(docs, shards=8, position=reading_order())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``<tables>/documents.parquet``."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
