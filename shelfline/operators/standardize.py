"""Per-store standardization of raw records into canonical catalogue rows.

Each store has its own raw layout and rules; the shared steps (cleaning,
the title/author split, number parsing, genre levels, numbering) are
Column expressions, so a whole store is standardized in one scan, one
Python pass for match keys, and one bounded shuffle for the IDs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.genres import LEVELS, category_id, empty_to_null, last_non_null, nth, split_stripped
from shelfline.functions.numbers import count_text, halve_and_round1, to_amount, to_count
from shelfline.functions.text import WS, WS_CLASS, clean, match_key, missing_as_null, strip_chars, strip_ws
from shelfline.operators.cleaning import clean_columns, is_book
from shelfline.operators.ids import format_id, number_rows

CATALOG_COLUMNS = [
    "ID", "store", "line_no", "Title", "Title_Std", "Author", "Author_Std",
    "Price", "Reviews", "Score", "Number_Of_Pages",
    "Genre1", "Genre2", "Genre3", "Genre4", "Genre5", "Genre6",
    "First_Genre", "Last_Genre", "Category_ID", "Category_Path",
    "Publisher", "Publisher_Std", "Cover_Type", "Publishing_Date", "Language", "Translator",
]
# Columns made from cleaned text that may be left with outer white space, nothing or a null-like token, and those
# that have no outer white space.  The other text columns are clean when they are made.
KEY_COLUMNS = ["Title_Std", "Author_Std", "Publisher_Std"]
GENRE_COLUMNS = [*LEVELS, "First_Genre", "Last_Genre", "Category_ID"]

# Store B author credits: literal editor markers removed, in this order.
AUTHOR_MARKERS_B = ["...", "SZERZŐ", "Szerkesztette:", "Szerkesztette", "Összeállította", "Össz.:", "Össz."]
# Credits of capitalized words alone, which need no cleanup unless a marker is among them.
PLAIN_NAMES = r"^\p{IsUppercase}[\p{L}-]*(?: \p{IsUppercase}[\p{L}-]*)*\z"
# Lower-case name particles kept in store B author credits.
NAME_PARTICLES_B = ["von", "van", "der", "de", "gróf", "dr"]

# Words in store C's language field that mean it holds no usable cover text.
COVER_VETO_WORDS = [
    "Korhatár", "hibátlan", "hangoskönyv", "könyv", "rajzaival", "mappában", "CD", "plüss", "Rajzolta",
    "Windows", "térkép", "Típus", "cm", "pdf", "mobi", "ISBN", "Infinity", "kártya",
]
# Hungarian cover kinds, tried in this order against store C's language field.
COVER_KEYWORDS = [
    "hajtogatott", "irkafűzött", "kapcsos", "kartonált", "kasírozott", "kemény", "keménytábla", "kötve",
    "lapozó", "leporelló", "műanyag", "műbőr", "nylon", "puhatáblás", "spirál", "Spirál", "szabadlapos",
    "vászon", "bőr", "velúr", "borító", "díszdobozban", "díszkötésben", "tokban", "félbőr", "félkarton",
    "félműbőr", "félvászon", "flexi", "fűzve", "gyűrűs mappa",
]


# ---------------------------------------------------------------- scalar rules

def clean_author_b(a: Column) -> Column:
    """Store B author credit cleanup (editor notes, numbers, lower-case words)."""
    s = F.regexp_replace(a, r"\([^)]*\)", "")
    for marker in AUTHOR_MARKERS_B:
        s = F.replace(s, F.lit(marker), F.lit(""))
    s = F.regexp_replace(s, f"{WS_CLASS}+és{WS_CLASS}+", ", ")
    s = F.regexp_replace(s, f"{WS_CLASS}+and{WS_CLASS}+", ", ")
    s = F.regexp_replace(s, r"\p{Nd}+", "")
    words = F.filter(F.split(s, f"{WS_CLASS}+"), lambda w: w != "")
    kept = F.filter(
        words,
        lambda w: w.rlike(r"^\p{IsUppercase}") | F.lower(w).isin(NAME_PARTICLES_B),
    )
    marked = reduce(lambda x, y: x | y, [a.contains(marker) for marker in AUTHOR_MARKERS_B if marker.isalpha()])
    return clean(F.when(a.rlike(PLAIN_NAMES) & ~marked, a).otherwise(F.array_join(kept, " ")))


def valid_cover(c: Column) -> Column:
    """NULL when the cover text holds an ISBN or starts with a digit."""
    return F.when(~(c.contains("ISBN") | c.rlike(r"^\p{Nd}")), c)


def split_publisher_year(p: Column) -> tuple[Column, Column]:
    """(name before the first comma, first four digits of the second comma part)."""
    has_comma = p.contains(",")
    name = F.when(has_comma, F.split_part(p, F.lit(","), F.lit(1))).otherwise(p)
    year = F.regexp_extract(F.split_part(p, F.lit(","), F.lit(2)), r"(\p{Nd}{4})", 1)
    return name, F.when(has_comma & (year != ""), year)


def recover_cover_year(language: Column, edition: Column, publish_date: Column) -> tuple[Column, Column]:
    """Store C: cover kind and production year hidden in Hungarian text of the language field."""
    vetoed = language.isNull()
    for w in COVER_VETO_WORDS:
        vetoed = vetoed | language.contains(w)
    keyword = F.coalesce(*[F.when(language.contains(k), F.lit(k)) for k in COVER_KEYWORDS])
    year = F.regexp_extract(language, f"Gyártási év:{WS_CLASS}*(\\p{{Nd}}{{4}})", 1)
    cover = F.when(vetoed, edition).otherwise(F.coalesce(keyword, edition))
    date = F.when(vetoed, publish_date).otherwise(F.coalesce(F.when(year != "", year), publish_date))
    return cover, date


def cut_author_from_title(t: Column, a: Column, kt: Column, ka: Column) -> Column:
    """Drop the author's name from the front or the end of a title.

    Keys decide whether it is there; the cut uses the length of the author
    text itself, then strips spaces, dashes and colons."""
    n = F.length(a)
    cut_front = strip_chars(F.substr(t, n + F.lit(1)), " -:")
    cut_back = strip_chars(F.left(t, F.greatest(F.length(t) - n, F.lit(0))), " -:")
    usable = t.isNotNull() & a.isNotNull() & (ka != "")
    return (
        F.when(~usable, t)
        .when(kt.startswith(ka), cut_front)
        .when(kt.endswith(ka), cut_back)
        .otherwise(t)
    )


# ---------------------------------------------------------------- store rules

def _genres_b(category: Column) -> dict[str, Column]:
    parts = split_stripped(category, ">")
    levels = {g: empty_to_null(nth(parts, i)) for i, g in enumerate(LEVELS)}
    return {
        **levels,
        "First_Genre": nth(parts, 1),
        "Last_Genre": F.try_element_at(parts, F.lit(-1)),
        "Category_ID": category_id([F.col(g) for g in LEVELS]),
        "Category_Path": category,
    }


def _genres_c() -> dict[str, Column]:
    levels = {g: F.col(f"category_{i + 1}") if i < 4 else F.lit(None).cast("string") for i, g in enumerate(LEVELS)}
    return {
        **levels,
        "First_Genre": F.col("Genre1"),
        "Last_Genre": last_non_null(LEVELS),
        "Category_ID": category_id([F.col(g) for g in LEVELS]),
        "Category_Path": F.lit(None).cast("string"),
    }


def _genres_l(categories: Column) -> dict[str, Column]:
    raw_parts = F.split(categories, ",")
    levels = {g: empty_to_null(strip_ws(nth(raw_parts, i)))
              for i, g in enumerate(LEVELS)}
    raw_levels = [F.when(F.col(g).isNotNull(), nth(raw_parts, i)) for i, g in enumerate(LEVELS)]
    return {
        **levels,
        "First_Genre": F.col("Genre1"),
        "Last_Genre": last_non_null(LEVELS),
        "Category_ID": category_id(raw_levels),
        "Category_Path": F.lit(None).cast("string"),
    }


def _with_columns_in_steps(df: DataFrame, cols: dict[str, Column], first: list[str]) -> DataFrame:
    """Add the level columns first, then the columns that read them."""
    df = df.withColumns({k: cols[k] for k in first})
    return df.withColumns({k: v for k, v in cols.items() if k not in first})


STORE_LETTERS = ("B", "C", "L")


def keep_rows(raw: DataFrame, store: str) -> DataFrame:
    """The rows of a raw table that become catalogue rows (store B: books only)."""
    return raw.where(is_book(F.col("category"))) if store == "B" else raw


def standardize(raw: DataFrame, store: str, keep: tuple[str, ...] = (), bucket_width: int | None = None,
                id_start: Column | None = None) -> DataFrame:
    """Canonical catalogue rows for one store's raw records.

    ``keep`` names cleaned raw columns to carry along (prefixed ``raw_``).
    ``id_start`` shifts the numbering, for runs that continue earlier ones.
    """
    kept = clean_columns(keep_rows(raw, store))
    df = kept.withColumns({"_t": F.col("title"), "_a": F.col("author")})
    df = df.withColumns({"_kt": match_key("_t"), "_ka": match_key("_a")})
    title = clean(cut_author_from_title(F.col("_t"), F.col("_a"), F.col("_kt"), F.col("_ka")))
    author = clean_author_b(F.col("_a")) if store == "B" else F.col("_a")
    df = df.withColumns({"Title": title, "Author": author})

    if store == "B":
        name, year = split_publisher_year(F.col("publisher"))
        df = df.withColumns({"Publisher": clean(name), "Publishing_Date": year})
        df = df.withColumns({
            "Cover_Type": F.when(~F.col("edition").startswith("Szállító"), valid_cover(F.col("edition"))),
            "Language": F.when(F.lower(F.col("language")) == "magyar", F.lit("magyar")),
            "Translator": F.lit(None).cast("string"),
        })
        genres = _genres_b(F.col("category"))
        price, score, reviews, pages = "price", "score", "reviews", "pages"
    elif store == "C":
        cover, date = recover_cover_year(F.col("language"), F.col("edition"), F.col("publish_date"))
        df = df.withColumns({
            "Publisher": F.col("publisher"),
            "Cover_Type": cover,
            "Publishing_Date": date,
            "Language": F.col("language"),
            "Translator": F.col("translator"),
        })
        genres = _genres_c()
        price, score, reviews, pages = "price", "score", "reviews", "pages"
    elif store == "L":
        df = df.withColumns({
            "Publisher": F.col("publisher"),
            "Cover_Type": valid_cover(F.col("cover_type")),
            "Publishing_Date": count_text(F.col("publication_year")),
            "Language": F.lit(None).cast("string"),
            "Translator": F.lit(None).cast("string"),
        })
        genres = _genres_l(F.col("categories"))
        price, score, reviews, pages = "price", "average_score", "votes", "num_pages"
    else:
        raise ValueError(f"unknown store {store!r}")

    score_value = halve_and_round1(to_amount(F.col(score))) if store == "C" else to_amount(F.col(score))
    df = df.withColumns({
        "Price": to_amount(F.col(price)),
        "Score": score_value,
        "Reviews": to_count(F.col(reviews)),
        "Number_Of_Pages": to_count(F.col(pages)),
    })
    df = _with_columns_in_steps(df, genres, [*LEVELS, "First_Genre", "Last_Genre"] if store == "B" else LEVELS)
    # most titles and authors are still as they were, so their keys are known
    df = df.withColumns({
        "Title_Std": F.when(F.col("Title") == F.col("_t"), F.col("_kt")).otherwise(match_key("Title")),
        "Author_Std": F.when(F.col("Author") == F.col("_a"), F.col("_ka")).otherwise(match_key("Author")),
        "Publisher_Std": match_key("Publisher"),
    })
    # Every column is final before the numbering shuffle, so the numbering
    # stage only sorts and counts.
    last_step = dict.fromkeys(KEY_COLUMNS, clean) | dict.fromkeys(GENRE_COLUMNS, missing_as_null)
    final = [last_step.get(c, F.col)(c).alias(c) for c in CATALOG_COLUMNS if c not in ("ID", "store")]
    extra = [F.col(k).alias(f"raw_{k}") for k in keep]
    df = df.select(*final, *extra)
    df = number_rows(df, "line_no", out_col="_no", start=id_start,
                     **({"bucket_width": bucket_width} if bucket_width else {}))
    df = df.withColumns({"ID": format_id(F.lit(store), F.col("_no")), "store": F.lit(store)})
    return df.select(*CATALOG_COLUMNS, *[f"raw_{k}" for k in keep])
