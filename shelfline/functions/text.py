"""Text cleaning and match keys as Column expressions.

Everything here runs inside the JVM.  Match keys need Unicode NFKD
decomposition, which Spark SQL lacks, so a table of what each character leaves
in a key is made from Python's Unicode data and becomes part of the query.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Unicode (and Python's str.strip) treats as white space,
# including the information separators U+001C to U+001F.
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS_CLASS = f"[{WS}]"
WS_CHARS = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# No character beyond this one decomposes into letters or digits of a key.
LAST_DECOMPOSED = 0x1FFFF

# Whole-cell tokens that mean "missing" (the defaults of pandas' CSV reader),
# compared case-sensitively after stripping.  The empty string is also missing.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
LONGEST_TOKEN = max(map(len, NULL_TOKENS))

# One anchored pattern for "empty or a null-like token": a single expression
# instead of one comparison per token keeps plans small.
_NULL_TOKEN_PATTERN = "^(?:" + "|".join(re.escape(t) for t in NULL_TOKENS) + ")?\\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_null_token(c: Column | str) -> Column:
    """True when the text, exactly as given, is empty or a null-like token."""
    return col_of(c).rlike(_NULL_TOKEN_PATTERN)


def missing_as_null(c: Column | str) -> Column:
    """The text exactly as given, or NULL when it is empty or a null-like token.

    Most texts are longer than any token and need no comparison."""
    s = col_of(c)
    return F.when((F.octet_length(s) > LONGEST_TOKEN) | ~is_null_token(s), s)


def clean(c: Column | str) -> Column:
    """Strip outer white space, then turn empty text and null-like tokens into NULL."""
    return missing_as_null(strip_ws(c))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends, like Python's ``str.strip(chars)``."""
    return F.btrim(col_of(c), F.lit(chars))


def key_of_text(s: str) -> str:
    """The match key of one Python string: decomposed (NFKD), lower case, only ASCII letters, digits and white space."""
    return re.sub(r"[^a-z0-9\s]", "", unicodedata.normalize("NFKD", s).lower())


@cache
def letters_in_keys() -> tuple[dict[str, str], dict[str, str]]:
    """What characters beyond ASCII leave in a match key: those that leave one letter, and those that leave several."""
    found = {char: key_of_text(char) for char in map(chr, range(0x80, LAST_DECOMPOSED + 1))}
    return ({char: key for char, key in found.items() if len(key) == 1 and key != char},
            {char: key for char, key in found.items() if len(key) > 1})


@cache
def spans_of_several() -> str:
    """A pattern class of few spans that hold every character leaving several letters in a key.

    A class naming each of them would be compared one by one with every character of a text."""
    spans: list[list[int]] = []
    for code in sorted(map(ord, letters_in_keys()[1])):
        if spans and code - spans[-1][1] < 0x40:
            spans[-1][1] = code
        else:
            spans.append([code, code])
    return "[" + "".join(f"\\x{{{first:X}}}-\\x{{{last:X}}}" for first, last in spans) + "]"


@cache
def spelling() -> tuple[str, str]:
    """What ``translate`` needs to turn text into its key: characters with their letters, then common ones that leave nothing."""
    one = {char: char.lower() for char in ascii_uppercase} | letters_in_keys()[0]
    common = [*range(0x370), *range(0x2010, 0x2070)]  # Latin letters, accents and punctuation
    nothing = [char for char in map(chr, common) if char != "\0" and not char.isspace() and not key_of_text(char)]
    return "".join(one) + "".join(nothing), "".join(one.values())


def match_key(c: Column | str) -> Column:
    """Accent-free, lower-case key keeping only ASCII letters, digits and white space.

    White space is neither collapsed nor trimmed, so 'Simon & Schuster' keys
    to 'simon  schuster'.  NULL stays NULL.  Only text with rare characters
    needs patterns, and only if it has ligatures, fractions and the like is it
    taken apart.  Spark works out an expression once for all its uses only if a
    condition that is always tested has it twice, as it has ``key`` here.
    """
    text = col_of(c)
    several = letters_in_keys()[1]
    spelled = F.str_to_map(F.lit(",".join(f"{char}:{key}" for char, key in several.items())), F.lit(","), F.lit(":"))
    apart = F.array_join(F.transform(F.split(text, ""), lambda char: F.coalesce(F.try_element_at(spelled, char), char)), "")
    key = F.translate(text, *spelling())  # characters that leave several letters are still there
    rare = F.translate(F.when(text.rlike(spans_of_several()), apart).otherwise(text), *spelling())
    plain = (F.octet_length(key) == 0) | key.rlike(r"^[a-z0-9 ]*\z")
    return F.when(plain, key).otherwise(F.regexp_replace(rare, f"[^a-z0-9{WS}]", ""))
