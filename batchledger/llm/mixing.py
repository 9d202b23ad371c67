"""Interleave the sources of a corpus by target weights.

Each source is cut into blocks of equal length.  Of all weights W, block k of a
source with weight w may not start before slot k * W / w and must be done by
slot (k + 1) * W / w; taking the eligible block with the earliest deadline for
every slot keeps each source less than one block away from its share, wherever
reading stops.  Weights are whole numbers, so after W slots every source has
had exactly w blocks and the order starts again: only the first W slots are
dealt in one place, and the tasks find the slot of every block from them.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.llm.totals import buckets, range_bucket, running_total
from batchledger.session import materialize

BLOCK_CHARS = 10_000
TEMPER = 0.7
PARTS = 10_000
NO_SOURCE = "null"


def deal_period(weights: dict[str, int]) -> list[tuple[str, int, int, int, int, int]]:
    """(source, weight, block, release, deadline, slot) of the first W blocks,
    as many of each source as it weighs."""
    total = sum(weights.values())
    waiting = sorted((k * total // w, -(-(k + 1) * total // w), s, k) for s, w in weights.items() for k in range(w))
    dealt, ready, at = [], [], 0
    for slot in range(total):
        while at < total and waiting[at][0] <= slot:
            release, *block = waiting[at]
            heappush(ready, (*block, release))
            at += 1
        deadline, source, block, release = heappop(ready)
        dealt.append((source, weights[source], block, release, deadline, slot))
    return dealt


def tempered_weights(sizes: dict[str, int], power: float = TEMPER, parts: int = PARTS) -> dict[str, int]:
    """Weight of each source: its length to a power below 1, which lifts small
    sources, in whole parts of about ``parts``, and at least one."""
    lifted = {s: float(n) ** power for s, n in sizes.items()}
    total = sum(lifted.values()) or 1.0
    return {s: max(1, round(parts * n / total)) for s, n in lifted.items()}


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, int] | None = None,
    block_chars: int = BLOCK_CHARS,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """All rows and columns of ``docs`` with their place in the mix.

    Adds ``block`` (of its source, from 0, by the characters in the source's
    texts of smaller ``key``), ``release`` and ``deadline`` (the slots between
    which the block may lie) and ``slot``.  Reading by slot, then ``key``,
    follows the target weights until a source runs out and leaves its slots
    empty; the others keep their ratio from there.

    ``weights`` are positive whole numbers; a source without one weighs 1.  By
    default they come from :func:`tempered_weights`.  Their sum is the number of
    slots that are dealt in one place.  ``key`` is a whole number; rows without
    one come first.  A null source is a source, a null text has no characters,
    no row is dropped or repeated, and columns of ``docs`` named like the new
    ones are replaced.
    """
    new = ["block", "release", "deadline", "slot"]
    placed = docs.drop(*[c for c in new if c in docs.columns]).select(
        "*",
        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("_size"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(NO_SOURCE)).alias("_source"),
    )
    light = placed.select("_source", key, "_size")
    sizes = dict(light.groupBy("_source").agg(F.sum("_size")).collect())
    if weights is None:
        shares = tempered_weights(sizes)
    else:
        given = {NO_SOURCE if s is None else f"={s}": w for s, w in weights.items()}
        shares = {s: given.get(s, 1) for s in sizes}
    dealt = docs.sparkSession.createDataFrame(
        deal_period(shares), "_of string, _weight long, _step long, release long, deadline long, _slot long"
    )
    dealt = materialize(dealt, "mix-slots")

    mixed = running_total(placed, light, "_source", [key], "_size", "_before", range_bucket(light, key))
    weight = dealt.where("_step = 0").select(F.col("_of").alias("_source"), "_weight")
    block = F.col("block")
    steps = dealt.select(F.col("_of").alias("_source"), "_step", "release", "deadline", F.col("_slot").alias("slot"))
    # Slots of the periods that have passed before the block.
    passed = F.expr("block div _weight") * F.lit(sum(shares.values()))
    return (
        mixed.withColumn("block", F.floor(F.col("_before") / F.lit(block_chars)))
        .join(weight, "_source")
        .withColumns({"_step": block % F.col("_weight"), "_passed": passed})
        .join(steps, ["_source", "_step"])
        .withColumns({c: F.col(c) + F.col("_passed") for c in new[1:]})
        .select(*[c for c in docs.columns if c not in new], *new)
    )


def number_places(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``place``: the rank of each row by slot, then ``key``, from 1 without
    gaps.  Meant for rows without texts, which are written once and read again."""
    held = materialize(mixed.drop("place"), "mixed-rows")
    # Many rows may share a slot, so ranges follow slot and key together.
    ranges = F.lit(4 * buckets(held) + 1)
    ranked = held.select(
        "*", F.lit(0).alias("_all"), F.lit(1).alias("_one"), (F.col("slot") * ranges + range_bucket(held, key)).alias("_range")
    )
    counted = running_total(ranked, ranked, "_all", ["slot", key], "_one", "place", range_bucket(ranked, "_range"))
    return counted.withColumn("place", F.col("place") + 1).drop("_all", "_one", "_range")
