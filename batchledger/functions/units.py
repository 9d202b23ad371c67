"""Sizes: exact bytes from listing text, and GiB / TiB for output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTES_PER_GIB = float(1024**3)

# Exact byte sizes parsed from listing text keep two decimals.
SIZE_TYPE = T.DecimalType(38, 2)


# Listing sizes are exact to a hundredth of a byte.  Sums are taken over whole
# hundredths, as decimals of 38 digits.
HUNDREDTHS_PER_BYTE = 100


def gib_from_hundredths(total: Column) -> Column:
    """A sum of hundredths of bytes to GiB, 0 when there are none."""
    return F.coalesce(total.cast("double") / F.lit(HUNDREDTHS_PER_BYTE * BYTES_PER_GIB), F.lit(0.0))


def gib(byte_sum: Column) -> Column:
    """Bytes (decimal or integer) to GiB as a double; null stays null."""
    return byte_sum.cast("double") / F.lit(BYTES_PER_GIB)


def gib_or_zero(byte_sum: Column) -> Column:
    """Bytes to GiB, 0 when there are none."""
    return F.coalesce(gib(byte_sum), F.lit(0.0))


def plain_number(x: Column) -> Column:
    """A double as fixed-point text without trailing zeros (no exponent)."""
    text = x.cast(T.DecimalType(38, 28)).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
