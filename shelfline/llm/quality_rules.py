"""Quality rules: repetition and length limits, then resemblance to trusted text.

Every text becomes a bag of hashed n-grams: its words, its word pairs and the
last two characters of its words.  One multinomial over the buckets is counted
on trusted documents, one on all documents.  A text's score is the mean
log-likelihood ratio of its n-grams between the two, so long and short texts
compare; texts under the threshold fail.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import read, whole, without_blanks, words

BUCKETS = 10_000
TRUSTED_ROWS = 20_000
THRESHOLD = -0.25  # mean log-likelihood ratio for each n-gram
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows
WINDOW = 5


def hashes(found: Column) -> Column:
    """A 64-bit hash for each word of an array."""
    return F.transform(found, lambda word: F.xxhash64(word))


def n_grams(found: Column, hashed: Column) -> Column:
    """The buckets of all n-grams of an array of words and its ``hashes``."""

    def bucket(value: Column) -> Column:
        return F.pmod(value, F.lit(BUCKETS)).cast("int")

    pairs = F.zip_with(F.slice(hashed, 2, F.greatest(F.size(hashed) - 1, F.lit(0))),
                       F.slice(hashed, 1, F.greatest(F.size(hashed) - 1, F.lit(0))),
                       lambda second, first: bucket(F.xxhash64(first, second)))
    return F.concat(F.transform(hashed, bucket), pairs,
                    F.transform(found, lambda word: bucket(F.xxhash64(F.lit("end"), F.right(word, F.lit(2))))))


def bucket_counts(docs: DataFrame) -> list[int]:
    """How many n-grams of all texts fall into each bucket."""
    found = docs.select(words(whole(F.col("text"))).alias("words")).withColumn("hashes", hashes(F.col("words")))
    buckets = found.select(F.explode(n_grams(F.col("words"), F.col("hashes"))).alias("bucket"))
    counts = buckets.groupBy("bucket").count().collect()
    of_bucket = {row["bucket"]: row["count"] for row in counts}
    return [of_bucket.get(bucket, 0) for bucket in range(BUCKETS)]


def log_ratios(docs: DataFrame, trusted: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> list[float]:
    """The log-likelihood ratio of each bucket between trusted and all documents.

    At most ``trusted_rows`` ids of ``trusted``, chosen by a hash, are
    counted; all of ``docs`` is.  Without trusted documents every ratio is 0."""
    ids = trusted.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    target = bucket_counts(docs.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi"))
    if not sum(target):
        return [0.0] * BUCKETS
    raw = bucket_counts(docs)
    of_target, of_raw = sum(target) + BUCKETS, sum(raw) + BUCKETS
    return [log((t + 1) / of_target) - log((r + 1) / of_raw) for t, r in zip(target, raw, strict=True)]


def with_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` to rows with ``hashes``: how many words lie in a
    window of ``WINDOW`` words that the text has twice or more.

    Most texts repeat no window and are done.  In others, sorted by hash, equal
    windows are neighbours; the places of windows with an equal neighbour,
    sorted again, each add the words up to the next place."""
    windows = F.transform(F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1),
                          lambda at: F.xxhash64(F.slice("hashes", at, WINDOW)))
    rows = rows.withColumn("windows", F.when(F.size("hashes") > WINDOW, windows))
    placed = F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at")))
    any_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("windows", F.when(any_repeat, F.array_sort(placed)))
    none = F.lit(None).cast("struct<hash:bigint,at:int>")
    size = F.size("windows")
    before = F.concat(F.array(none), F.slice("windows", 1, size - 1))
    after = F.concat(F.slice("windows", 2, size - 1), F.array(none))
    neighbours = F.arrays_zip(F.col("windows").alias("own"), before.alias("before"), after.alias("after"))
    equal = F.filter(neighbours, lambda w: (w["own"]["hash"] == w["before"]["hash"]) | (w["own"]["hash"] == w["after"]["hash"]))
    rows = rows.withColumn("places", F.array_sort(F.transform(equal, lambda w: w["own"]["at"])))
    steps = F.zip_with("places", F.slice("places", 2, F.size("places") - 1),
                       lambda at, following: F.least(F.coalesce(following - at, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda sum, step: sum + step)
    return rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("windows", "places")


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The quality measures and verdict of every row of ``docs`` (``doc_id``, ``text``).

    ``trusted`` lists the ``doc_id`` of documents known to be good.  Returns
    one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``score``.  A null or blank text has no words, fails the base
    rules and scores 0.  Null and repeated ids are judged row by row.
    """
    ratios = F.lit(log_ratios(docs, trusted))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    measured = docs.select("doc_id", whole(text).alias("text")).select(
        "doc_id",
        words(text).alias("words"),
        F.char_length(without_blanks(text)).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    rows = with_repeats(measured.withColumn("hashes", hashes(F.col("words")))).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        n_grams(F.col("words"), F.col("hashes")).alias("n_grams"))
    total = F.aggregate("n_grams", F.lit(0.0), lambda sum, bucket: sum + F.get(ratios, bucket))
    scored = rows.withColumn("score", total / F.greatest(F.size("n_grams"), F.lit(1))).drop("n_grams")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def document_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict of every document, measured against those labelled as good."""
    trusted = read(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    return judge(read(spark, base_dir, "documents"), trusted)
