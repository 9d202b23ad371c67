"""Split a corpus into shards of nearly equal bytes by a histogram sort.

Every document has a position on a 63-bit line.  The bytes below candidate
boundaries are counted exactly over all partitions; only the intervals that
hold a wanted boundary are counted again with finer candidates, until each
boundary is near enough.  The documents then move once, to their shards.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.llm.totals import range_bucket, running_total
from batchledger.session import materialize

POSITION_BITS = 63
PROBE_BITS = 12


def text_position(text: str = "text", key: str = "doc_id") -> Column:
    """Position by text, then key: equal texts lie side by side, and a very
    large group of them can still be cut."""
    of_text = F.shiftrightunsigned(F.xxhash64(text), 32)
    of_key = F.shiftrightunsigned(F.xxhash64(key), 33)
    return F.shiftleft(of_text, 31).bitwiseOR(of_key)


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def find_splitters(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Positions that cut ``sizes`` (position, size) into shards of equal size.

    A cut is accepted within ``tolerance`` of a shard's size; where documents
    are larger than that, the nearest cut between two positions is taken.
    """
    splitters: dict[int, int] = {}
    wanted: dict[int, float] = {}
    open_at: dict[int, int] = {0: 0}
    total = bits = 0
    while bits == 0 or wanted:
        rows = sizes
        if bits:
            rows = sizes.where(F.shiftright("position", POSITION_BITS - bits).isin(list(open_at)))
        finer = min(bits + PROBE_BITS, POSITION_BITS)
        probe = F.shiftright("position", POSITION_BITS - finer)
        counted = sorted(tuple(r) for r in rows.groupBy(probe.alias("probe")).agg(F.sum("size")).collect())
        if bits == 0:
            total = sum(size for _, size in counted)
            wanted = {n: total * n / shards for n in range(1, shards)}
        ends, below, sums, inside = [], [], {}, None
        for probe_at, size in counted:
            parent = probe_at >> (finer - bits)
            if parent != inside:
                inside, sums[parent] = parent, open_at[parent]
                ends.append(probe_at)
                below.append(sums[parent])
            sums[parent] += size
            ends.append(probe_at + 1)
            below.append(sums[parent])
        next_open: dict[int, int] = {}
        for n, target in list(wanted.items()):
            if not ends:
                splitters[n] = 0
                del wanted[n]
                continue
            at = min(max(bisect_left(below, target), 1), len(below) - 1)
            near = min((at - 1, at), key=lambda i: abs(below[i] - target))
            if abs(below[near] - target) <= tolerance * total / shards or finer == POSITION_BITS:
                splitters[n] = ends[near] << (POSITION_BITS - finer)
                del wanted[n]
            else:
                next_open[ends[at] - 1] = below[at - 1]
        open_at, bits = next_open, finer
    return sorted(splitters.values())


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    tolerance: float = 0.001,
    position: Column | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """All columns of ``docs`` with ``size``, ``shard`` (0 up) and ``slot``.

    Shards differ in bytes by ``tolerance`` of a shard or by one document.
    ``slot`` numbers the documents of a shard from 0 without gaps, in the order
    of their positions.  By default equal texts share a shard unless a boundary
    must cut their group; another ``position`` (a non-negative long) keeps its
    order across and within shards.  Null and empty texts have size 1.  Columns
    of ``docs`` named like the new ones are replaced.  An empty table gives an
    empty one.
    """
    where = text_position(text, key) if position is None else position
    placed = docs.drop("size", "shard", "slot").select(
        "*", byte_size(text).alias("size"), where.alias("_position"), F.lit(1).alias("_one")
    )
    sizes = materialize(placed.select(F.col("_position").alias("position"), "size"), "shard-sizes")
    splitters = find_splitters(sizes, shards, tolerance)

    def shard_of(at: str) -> Column:
        cuts = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
        return F.size(F.filter(cuts, lambda cut: cut <= F.col(at))) if splitters else F.lit(0)

    light = sizes.select(shard_of("position").alias("shard"), F.col("position").alias("_position"), F.lit(1).alias("_one"))
    numbered = running_total(
        placed.withColumn("shard", shard_of("_position")),
        light,
        "shard",
        ["_position", key],
        "_one",
        "slot",
        range_bucket(light, "_position"),
    )
    return numbered.drop("_position", "_one")
