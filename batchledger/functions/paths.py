"""Path expressions: segments, depth, file name, stem, extension and parents.

All are built-in Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension of a file name: from its last dot to the end, when that dot is
# neither the first nor the last character.
_EXTENSION = r"(?s)^.+(\.[^.]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segments(path: Column | str) -> Column:
    """The non-empty ``/``-separated parts of a path, in order."""
    return F.array_remove(F.split(_col(path), "/"), "")


def depth(path: Column | str) -> Column:
    """Number of non-empty segments."""
    return F.size(segments(path))


def file_name(path: Column | str) -> Column:
    """Last non-empty segment, null for a path without one."""
    return F.try_element_at(segments(path), F.lit(-1))


def extension(name: Column | str) -> Column:
    """Extension with its dot and original case, or '' when there is none."""
    return F.regexp_extract(_col(name), _EXTENSION, 1)


def stem(name: Column | str) -> Column:
    """File name without its extension."""
    n = _col(name)
    return F.left(n, F.length(n) - F.length(extension(n)))


def parent(rel_path: Column | str) -> Column:
    """Text before the last ``/``; '' for a path without one."""
    path = _col(rel_path)
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def base_name(rel_path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(rel_path), "/", -1)


def first_part(rel_path: Column | str) -> Column:
    """Text before the first ``/`` (the whole path if it has none)."""
    return F.substring_index(_col(rel_path), "/", 1)


def below(folder: Column | str, top: Column | str) -> Column:
    """Path of ``folder`` below ``top``: '' for ``top`` itself."""
    f, t = _col(folder), _col(top)
    return F.when(f == t, F.lit("")).otherwise(F.substr(f, F.length(t) + 2))


def leading_prefix(line: Column | str, levels: int) -> Column:
    """Text before the ``levels``-th ``/``, or the whole text if it has fewer."""
    return F.substring_index(_col(line), "/", levels)
