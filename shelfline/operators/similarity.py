"""Near-duplicate titles: pairs of texts that share most of their words.

Two similar word sets share a common part that each of them reaches by
leaving out a few words: at a similarity of 0.8 the larger one leaves out a
fifth of its words at most, the smaller one a ninth.  So short texts are
brought together by the hashes of what is left of them, which finds every
pair and hardly any other.

Long texts have too many such parts.  Their word sets get ``bands * rows``
MinHash values instead, and texts that agree on every value of at least one
band become candidates.  With 5 rows and 15 bands a pair at similarity 0.8 is
a candidate with probability 1 - (1 - 0.8^5)^15 > 0.997.

Every candidate is checked with the exact Jaccard similarity, so no reported
pair is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import WS_CLASS


def word_set(text: Column | str) -> Column:
    """The distinct white-space separated words of a text."""
    return F.array_distinct(F.filter(F.split(text, f"{WS_CLASS}+"), lambda w: w != ""))


def minhash_bands(texts: DataFrame, bands: int, rows: int, seed: int = 17) -> DataFrame:
    """``texts`` (with ``_words``) once for each band: the other columns, the
    number of words ``_size`` and ``_band``, the band with its hash."""
    sig = F.transform(F.sequence(F.lit(0), F.lit(bands * rows - 1)),
                      lambda i: F.array_min(F.transform("_words", lambda w: F.xxhash64(w, i + F.lit(seed)))))
    # One explicit element per band: the signature is referenced once per
    # band, so the optimizer keeps it in its own projection instead of
    # recomputing it inside a lambda for every band.
    band_hashes = F.array(*[F.xxhash64(F.slice("_sig", b * rows + 1, rows)) for b in range(bands)])
    others = [name for name in texts.columns if name != "_words"]
    signed = texts.withColumn("_sig", sig).select(*others, F.size("_words").alias("_size"), band_hashes.alias("_bands"))
    # Exploding a constant index range (not the hash array itself) keeps the
    # filter Spark infers for the explode a constant, so it is not pushed
    # below the distinct with the whole signature inside it.
    return signed.select("*", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("_b")).select(
        *others, "_size", F.struct(F.col("_b").alias("band"), F.element_at("_bands", F.col("_b") + 1).alias("h")).alias("_band"))


# Up to so many words left out, parts of texts are cheap to list (106 of a text of 14 words).
MOST_LEFT_OUT = 2


def parts_of_words(most: Column) -> Column:
    """Hashes of the word set ``_words`` without up to ``most`` (0 to ``MOST_LEFT_OUT``) of its words."""
    hashes = F.transform("_words", lambda word: F.xxhash64(word))
    whole = F.array(F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)))
    parts, found = whole, F.when(most == 0, whole)
    for left_out in range(1, MOST_LEFT_OUT + 1):
        parts = F.array_union(parts, F.flatten(F.transform(parts, lambda part: F.transform(hashes, lambda word: part.bitwiseXOR(word)))))
        found = found.when(most == left_out, parts)
    return found


def near_duplicates(df: DataFrame, text_col: str, group_col: str, threshold: float = 0.8,
                    bands: int = 15, rows: int = 5) -> DataFrame:
    """Pairs of different texts in the same group with word-set Jaccard
    similarity of at least ``threshold``: (group, a, b, similarity), a < b.

    Only texts, word counts and hashes are shuffled.  Counts too far apart
    rule a candidate out before its words are compared.  The joins are sorted
    ones, as a text has many hashes and Spark would take them for few enough
    to send to every task."""
    texts = df.where(F.col(text_col).isNotNull()).select(group_col, text_col).distinct().withColumn(
        "_words", word_set(text_col)).where(F.size("_words") > 0)
    size = F.size("_words")
    # The small addend keeps a product like 5 * (1 - 0.8) from ending just below a whole number.
    as_larger = F.floor(size * F.lit(1 - threshold) + F.lit(1e-9))
    as_smaller = F.floor(size * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9))
    short = texts.where(as_larger <= MOST_LEFT_OUT)
    smaller, larger = [
        part.select(group_col, F.col(text_col).alias(name), size.alias(f"_size_{name}"), F.explode(parts_of_words(most)).alias("_part"))
        for name, part, most in (("a", short, as_smaller), ("b", short, as_larger))]
    ordered = (F.col("_size_a") < F.col("_size_b")) | ((F.col("_size_a") == F.col("_size_b")) & (F.col("a") < F.col("b")))
    close = F.col("_size_a") >= F.col("_size_b") * F.lit(threshold) - F.lit(1e-9)
    alike = smaller.hint("merge").join(larger, [group_col, "_part"]).where(ordered & close).select(group_col, "a", "b")

    # A long text can also be similar to a short one.
    long = F.floor(F.col("_size_b") * F.lit(1 - threshold) + F.lit(1e-9)) > MOST_LEFT_OUT
    near_long = size * F.lit(1 - threshold) >= F.lit((MOST_LEFT_OUT + 1) * threshold - 1e-9)
    banded = minhash_bands(texts.where(near_long), bands, rows)
    left, right = [banded.select(group_col, "_band", F.col(text_col).alias(name), F.col("_size").alias(f"_size_{name}"))
                   for name in ("a", "b")]
    alike = alike.unionByName(left.hint("merge").join(right.where(long), [group_col, "_band"]).where(ordered & close).select(
        group_col, "a", "b"))

    pairs = alike.select(group_col, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    words = word_set("a"), word_set("b")
    similarity = F.size(F.array_intersect(*words)) / F.size(F.array_union(*words))
    return pairs.select(group_col, "a", "b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
