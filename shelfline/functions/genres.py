"""Genre paths, genre levels and category IDs as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import col_of, strip_ws

LEVELS = ["Genre1", "Genre2", "Genre3", "Genre4", "Genre5", "Genre6"]


def split_stripped(c: Column | str, sep_regex: str) -> Column:
    """Split text on a separator pattern and strip white space from every part."""
    return F.transform(F.split(col_of(c), sep_regex), lambda p: strip_ws(p))


def nth(arr: Column, i: int) -> Column:
    """The i-th element (0-based) of an array, NULL when out of range."""
    return F.get(arr, i)


def empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def last_non_null(levels: Sequence[Column | str]) -> Column:
    """The deepest filled level."""
    return F.coalesce(*[col_of(c) for c in reversed(levels)])


def category_id(levels: Sequence[Column | str], leaf_first: bool = True) -> Column:
    """The first six characters of each filled level, deepest first or root
    first, keeping only Unicode letters and digits; NULL when nothing is left."""
    pieces = [F.substring(col_of(c), 1, 6) for c in levels]
    if leaf_first:
        pieces = list(reversed(pieces))
    joined = F.regexp_replace(F.concat_ws("", *pieces), r"[^\p{L}\p{N}]", "")
    return F.when(joined != "", joined)
