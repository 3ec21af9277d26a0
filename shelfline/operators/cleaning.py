"""Cell cleaning, match keys and the book / non-book split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import clean, match_key


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("line_no",)) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def clean_columns(df: DataFrame, exclude: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Apply the cleaning rule to every text column in one projection."""
    cols = set(text_columns(df, exclude))
    return df.select(*[clean(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def cells(df: DataFrame, store: str) -> DataFrame:
    """One row per text cell: (store, line_no, column, value), values cleaned."""
    cols = text_columns(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in cols])
    return df.select(F.lit(store).alias("store"), "line_no", F.inline(pairs))


def distinct_keys(values: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct non-null texts with their match keys.

    Deduplicating first (a partial aggregation before the shuffle) means each
    distinct text is keyed once, however often it repeats.
    """
    return (
        values.where(F.col(text_col).isNotNull())
        .select(F.col(text_col).alias("text"))
        .distinct()
        .select("text", match_key("text").alias("key"))
    )


def is_book(category) -> F.Column:
    """True when the cleaned category path contains 'Könyv' (composed, case-sensitive)."""
    return F.coalesce(clean(category).contains("Könyv"), F.lit(False))


def split_books(raw_b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store B records split into (books, non_books); raw columns unchanged."""
    flag = is_book(F.col("category"))
    return raw_b.where(flag), raw_b.where(~flag)
