"""Fingerprints of documents as Merkle trees.

The leaves are a text's paragraphs (its lines).  Runs of paragraphs form
sections, and sections form the root.  A section ends after a paragraph whose
own hash says so, not after a fixed number, so an inserted paragraph changes
one section and leaves the others alone.  Equal roots mean equal texts; where
roots differ, only the paragraphs of sections without an equal on the other
side can have changed.

Each paragraph also carries short hashes of its pieces (up to eight words,
ending early at punctuation).  They tell how alike two texts are when an edit
went through the middle of a paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchledger.llm.totals import range_bucket

#: Up to eight words with the white space after them.
PIECE = r"(?:\S*[^\s.,;:!?|]\s++){0,7}+\S*+\s*+"
WORD = r"\S*+\s*+"
#: Texts shorter than this are cut into single words.
SHORT_CHARS = 100
#: One paragraph in so many ends a section.
SECTION = 8


def merkle_tree(text: str | Column) -> Column:
    """struct<root, sections: array<struct<hash, paragraphs: array<hash>>>,
    pieces: array<bigint>> of a text.

    Hashes are MD5 in hexadecimal.  A null text has the tree of the empty one,
    which has one empty paragraph and no pieces.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    leaves = F.transform(F.split(text, "\n", -1), lambda line: F.md5(line.cast("binary")))
    closes = lambda leaf: F.pmod(F.crc32(leaf.cast("binary")), F.lit(SECTION)) == 0
    pattern = lambda regex: F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    pieces = F.filter(F.when(F.char_length(text) < SHORT_CHARS, pattern(WORD)).otherwise(pattern(PIECE)), lambda p: p != "")
    # let() keeps each level from being computed once for every use.
    return let(
        leaves,
        lambda held: let(
            F.filter(F.sequence(F.lit(1), F.size(held)), lambda n: closes(F.get(held, n - 1)) | (n == F.size(held))),
            lambda ends: let(
                F.transform(ends, lambda end, k: section(held, F.when(k > 0, F.get(ends, k - 1)).otherwise(0), end)),
                lambda sections: F.struct(
                    F.md5(F.array_join(sections["hash"], "").cast("binary")).alias("root"),
                    sections.alias("sections"),
                    F.transform(pieces, lambda p: F.shiftrightunsigned(F.xxhash64(F.rtrim(p)), 32)).alias("pieces"),
                ),
            ),
        ),
    )


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def section(leaves: Column, start: Column, end: Column) -> Column:
    """The section of the paragraphs after ``start`` up to ``end``."""
    inside = F.slice(leaves, start + 1, end - start)
    return F.struct(F.md5(F.array_join(inside, "").cast("binary")).alias("hash"), inside.alias("paragraphs"))


def fingerprint(tree: Column) -> Column:
    """A tree as one string: its root, a colon and eight digits for each piece."""
    digits = F.transform(tree["pieces"], lambda p: F.lpad(F.lower(F.hex(p)), 8, "0"))
    return F.concat(tree["root"], F.lit(":"), F.array_join(digits, ""))


def likeness(left: Column, right: Column) -> Column:
    """Share of the different pieces of two trees that both have: 1 for equal
    texts, 0 for texts with nothing in common."""
    count = lambda pieces: F.size(F.array_distinct(pieces))
    shared = F.size(F.array_intersect(left["pieces"], right["pieces"]))
    total = count(left["pieces"]) + count(right["pieces"])
    return (
        F.when(left["root"] == right["root"], 1.0).when(total == 0, 0.0).otherwise(2.0 * shared / total).cast("double")
    )


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Hashes of the paragraphs of ``left`` that ``right`` lacks, each once.

    Goes down the trees: equal roots end the search, and paragraphs are only
    compared in sections that differ.
    """
    others = F.transform(right["sections"], lambda s: s["hash"])
    differing = F.filter(left["sections"], lambda s: ~F.array_contains(others, s["hash"]))
    known = F.flatten(right["sections"]["paragraphs"])
    changed = F.array_except(F.flatten(F.transform(differing, lambda s: s["paragraphs"])), known)
    return F.when(left["root"] == right["root"], F.array().cast("array<string>")).otherwise(changed)


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``: its value in the row with
    the next smaller key; the row with the smallest takes from the largest.

    Keys are cut into ranges that are ordered apart.  Each range borrows the
    first row of the range below, so no task sees more than a range.  Rows of
    equal keys are ordered by the hash of ``columns``; null keys come last.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    light = docs.select(order.alias("_order"))
    bucket = range_bucket(light, "_order")
    heads = light.groupBy(bucket.alias("_range")).agg(F.max("_order").alias("_head"))
    down = Window.orderBy(F.desc("_range"))
    # A few rows for each shuffle partition, so one task may order them.
    heads = heads.select(
        F.coalesce(F.lead("_head").over(down), F.max("_head").over(Window.partitionBy())).alias("_head"),
        F.col("_range").alias("_borrower"),
    )
    placed = docs.select("*", order.alias("_order")).withColumn("_range", bucket)
    borrowed = (
        placed.join(F.broadcast(heads), F.col("_order") == F.col("_head"))
        .select(*placed.drop("_range").columns, F.col("_borrower").alias("_range"), F.lit(1).alias("_borrowed"))
    )
    inside = Window.partitionBy("_range").orderBy("_borrowed", F.desc("_order"), F.xxhash64(*columns))
    rows = placed.withColumn("_borrowed", F.lit(0)).unionByName(borrowed)
    following = [F.lead(c).over(inside).alias(f"next_{c}") for c in columns]
    return rows.select("*", *following).where("_borrowed = 0").drop("_order", "_range", "_borrowed")
