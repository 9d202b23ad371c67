"""Cloud listing text: scan, clean, parse and quarantine.

The store is seen only through the text its listing tool prints, one
``<path>; Content Length: <n> <unit>`` line per object, mixed with tool
messages.  These steps turn that text into (stage, path, exact bytes) rows and
set aside every line that does not parse, with the reason, instead of failing
the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.paths import leading_prefix
from batchledger.functions.units import SIZE_TYPE
from batchledger.rules import Rules

# The characters Python's str.strip() removes: every code point up to U+3000
# that str.isspace() accepts.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _strip(text: Column) -> Column:
    """Remove surrounding white space; a plain character trim, no regex."""
    return F.btrim(text, F.lit(WHITESPACE))


def _stage_of(container: Column, rules: Rules) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in rules.containers for x in pair])
    return F.try_element_at(mapping, container)


def listing_scan(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per distinct (stage, line) of the known containers, text unchanged."""
    return listing_stage_lines(listing, rules).distinct()


def clean_lines(scanned: DataFrame, *carried: str) -> DataFrame:
    """Remove every ``INFO: ``, then drop blank lines and lines that mention the
    listing tool (lower-case ``azcopy`` anywhere, even inside a file name).
    Columns named in ``carried`` are kept."""
    cleaned = F.replace(F.col("line"), F.lit("INFO: "), F.lit(""))
    return (
        scanned.select("stage", cleaned.alias("line"), *carried)
        .where((_strip(F.col("line")) != "") & ~F.col("line").contains("azcopy"))
    )


def listing_stage_lines(listing: DataFrame, rules: Rules = Rules(), *carried: str) -> DataFrame:
    """(stage, line) of every listing row of a known container, repeats kept."""
    return listing.select(_stage_of(F.col("container"), rules).alias("stage"), "line", *carried).where(
        F.col("stage").isNotNull() & F.col("line").isNotNull()
    )


def distinct_lines(cleaned: DataFrame) -> DataFrame:
    """One row per distinct (stage, line), in one shuffle keyed by the line.

    Repeated lines are rare, so combining them before the shuffle would hash
    almost every line for no reduction; the rows are hash-partitioned by the
    line and de-duplicated after the exchange.  The line passed on is the
    group's own value (``any_value`` of a group of equal lines), so filters on
    parsed fields stay above the shuffle: each distinct line is parsed once,
    spread over all shuffle partitions.
    """
    return (
        cleaned.repartition("stage", "line")
        .groupBy("stage", F.col("line").alias("_line"))
        .agg(F.any_value("line").alias("line"))
        .select("stage", "line")
    )


def listing_clean(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Distinct cleaned (stage, line): a line listed with and without the
    ``INFO: `` prefix appears once.

    Removing identical raw lines first would change nothing here, so the
    cleaned lines are made distinct in a single shuffle.
    """
    return distinct_lines(clean_lines(listing_stage_lines(listing, rules)))


_SIZE_SHAPE = r"^Content Length: [0-9]+(\.[0-9]+)? \S+$"
_SIZE_PREFIX = len("Content Length: ")


def _parsed_fields(rules: Rules) -> list[Column]:
    """reason, path and the exact size of a cleaned line.

    The size is kept as a whole number of hundredths of a byte (``size_cb``),
    a decimal of 38 digits: the whole part and the fraction are multiplied by
    the unit apart and rounded once, so neither large sizes nor long fractions
    lose anything.  ``size_bytes`` is the same value in bytes.
    """
    line = F.col("line")
    separators = F.length(line) - F.length(F.replace(line, F.lit(";"), F.lit("")))
    size_text = _strip(F.substring_index(line, ";", -1))
    matched = size_text.rlike(_SIZE_SHAPE)
    body = F.substr(size_text, F.lit(_SIZE_PREFIX + 1))
    number = F.substring_index(body, " ", 1)
    unit = F.substring_index(body, " ", -1)
    units = F.create_map(*[F.lit(x) for pair in rules.size_units for x in pair])
    factor = F.try_element_at(units, unit).cast("long")
    whole = F.substring_index(number, ".", 1)
    fraction = F.when(number.contains("."), F.substring_index(number, ".", -1)).otherwise(F.lit(""))
    hundredths = (factor * 100).cast("decimal(15,0)")
    size = F.try_add(
        F.try_multiply(whole.try_cast("decimal(22,0)"), hundredths),
        F.round(F.concat(F.lit("0."), fraction, F.lit("0")).try_cast("decimal(20,20)") * hundredths, 0),
    ).try_cast("decimal(38,0)")
    size_cb = F.when(matched & factor.isNotNull(), size)
    reason = (
        F.when(separators != 1, F.lit("separator"))
        .when(~matched, F.lit("size"))
        .when(factor.isNull(), F.lit("unit"))
        .when(size_cb.isNull(), F.lit("size"))
    )
    path = _strip(F.substring_index(line, ";", 1))
    return [reason.alias("reason"), path.alias("path"), size_cb.alias("size_cb")]


def with_size_bytes(df: DataFrame) -> DataFrame:
    """Adds ``size_bytes``, the exact decimal size, from ``size_cb``."""
    return df.withColumn("size_bytes", (F.col("size_cb").cast("decimal(38,0)") / F.lit(100)).cast(SIZE_TYPE))


def parse_lines(cleaned: DataFrame, rules: Rules = Rules(), *carried: str) -> DataFrame:
    """(stage, line, reason, path, size_cb, size_bytes); reason is null for a
    parsed line."""
    return with_size_bytes(cleaned.select("stage", "line", *_parsed_fields(rules), *carried))


def parsed_files(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, path, size_bytes, size_cb) of every cleaned line that parses."""
    return (
        parse_lines(listing_clean(listing, rules), rules)
        .where(F.col("reason").isNull())
        .select("stage", "path", "size_bytes", "size_cb")
    )


def listing_parse(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, path, size_bytes) of every cleaned line that parses.

    Sizes are exact: the number times 1024^k for B, KiB, MiB, GiB and TiB.
    """
    return parsed_files(listing, rules).select("stage", "path", "size_bytes")


def listing_rejects(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Quarantine: (stage, line, reason) of cleaned lines that do not parse.

    reason is 'separator' (not exactly one ';'), 'size' (no
    'Content Length: <number> <unit>') or 'unit' (unknown unit).
    """
    return (
        parse_lines(listing_clean(listing, rules), rules)
        .where(F.col("reason").isNotNull())
        .select("stage", "line", "reason")
    )


def prefix_listing(listing: DataFrame, levels: int = 2, containers: list[str] | None = None) -> DataFrame:
    """Distinct leading prefixes of the raw lines of each container.

    The prefix is the text before the ``levels``-th ``/``, or the whole line
    (size text included) when it has fewer.  No cleaning is applied.
    """
    if levels < 1:
        raise ValueError("levels must be at least 1")
    rows = listing if containers is None else listing.where(F.col("container").isin(containers))
    return rows.select("container", leading_prefix("line", levels).alias("prefix")).distinct()
