"""Batch names and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a four-digit year and one- or two-digit month and day.
_LENIENT_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(text: Column | str) -> Column:
    """Parse ``YYYY-M-D`` (padded or not) to a date; null if it is no real date."""
    t = _col(text)
    return F.when(t.rlike(_LENIENT_DATE), F.try_to_date(t, "yyyy-M-d"))


def batch_state(batch: Column | str) -> Column:
    """Text before the first ``_`` of a batch name."""
    return F.substring_index(_col(batch), "_", 1)


def batch_date_text(batch: Column | str) -> Column:
    """Text after the first ``_`` of a batch name ('' if there is none)."""
    return F.regexp_extract(_col(batch), r"(?s)^[^_]*_(.*)$", 1)
