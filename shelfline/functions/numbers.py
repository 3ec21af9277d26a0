"""Lenient number parsing for scraped price, score, review and page texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import col_of

# A finite plain decimal number: optional sign, digits with an optional
# fraction, and an optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_amount(c: Column | str) -> Column:
    """Price-like text to a double: commas become dots, everything but digits
    and dots is dropped, the rest is read as a number (NULL when it is not).
    Signs are lost: '-5' gives 5.0; '1.234,56' gives NULL."""
    digits = F.regexp_replace(F.translate(col_of(c), ",", "."), r"[^0-9.]+", "")
    return F.regexp_extract(digits, r"^([0-9]+\.?[0-9]*|\.[0-9]+)$", 1).try_cast("double")


def to_count(c: Column | str) -> Column:
    """Count-like text to a long: commas become dots, the whole text must be a
    plain finite number, and it is truncated toward zero.  '320 oldal' and
    '12d' give NULL, '3,9' gives 3."""
    s = F.translate(col_of(c), ",", ".")
    d = F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(finite, d.try_cast("long"))


def count_text(c: Column | str) -> Column:
    """The count rule written back as a decimal integer ('2015.0' gives '2015')."""
    return to_count(c).cast("string")


def halve_and_round1(c: Column | str) -> Column:
    """Halve a score and round it to one decimal by its exact binary value,
    exact ties going to even (Python's ``round(x / 2, 1)``).

    ``h * 10`` is split into its rounded sum ``s`` and the rounding error
    ``e``; on an apparent tie the sign of ``e`` tells which side the exact
    value lies on."""
    x = col_of(c)
    h = x / F.lit(2.0)
    a = h * F.lit(8.0)
    b = h * F.lit(2.0)
    s = a + b
    e = b - (s - a)
    frac = s % F.lit(1.0)
    low = s - frac
    low_even = (low % F.lit(2.0)) == F.lit(0.0)
    k = (
        F.when(frac > 0.5, low + 1)
        .when(frac < 0.5, low)
        .when(e > 0, low + 1)
        .when(e < 0, low)
        .when(low_even, low)
        .otherwise(low + 1)
    )
    big = F.abs(s) >= F.lit(float(2**52))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(big, s / F.lit(10.0)).otherwise(k / F.lit(10.0))
