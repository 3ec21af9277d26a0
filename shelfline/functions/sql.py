"""Pieces for writing reference SQL over the input tables (DuckDB dialect).

The reference queries restate what a job returns in plain SQL, so tests can
compare the Spark job with an independent formulation.
"""

from __future__ import annotations

from shelfline.functions.text import NULL_TOKENS

# The white space characters that cleaning strips, as literal characters.
WS_CHARS = "".join(chr(c) for c in [
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])


def sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


WS = sql_text(WS_CHARS)
TOKENS = ", ".join(sql_text(t) for t in ["", *NULL_TOKENS])


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def clean(x: str) -> str:
    """Strip white space, then NULL for empty text and null-like tokens."""
    return f"(CASE WHEN {strip(x)} IN ({TOKENS}) THEN NULL ELSE {strip(x)} END)"


def missing_as_null(x: str) -> str:
    return f"(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END)"


def int_value(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"
