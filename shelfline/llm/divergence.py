"""How far the sources of a corpus differ from each other in their words.

Within a language every source gives each term a smoothed chance.  A source is
priced against another by the squared difference of their chances over the
other's chance, summed over all terms.  Terms are counted where the texts are
read.  Each source's counts are then cut into short sorted arrays of term
numbers, one for each part of the vocabulary, and a pair of sources is priced
part by part: terms of both, of either one, and of neither.  No task ever
holds a whole vocabulary, and all arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.text import read, stored, whole

LEAST_DOCUMENTS = 3  # in a language, for a term to be kept
TOP_TERMS = 200
TERMS_TOGETHER = 4096  # terms in one part of a vocabulary, about
COUNTS_AT_ONCE = 1 << 20  # counts that a task holds before it passes them on

# Every byte that is no part of a term becomes a space; A-Z become lower case.
TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)).lower()

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and of characters beyond ASCII."""
    return text.encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each language and source (``n``), and in how many texts (``docs``).

    Tasks add up what they read, so a term has a few rows for each source.
    Every language and source also has an empty term, so that those without
    terms are not lost."""

    def of_group(lang: str, source: str, counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        occurrences, texts = counts
        found = [b"", *occurrences]
        return pa.record_batch([
            pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array(found, pa.binary()).cast(pa.string()),
            pa.array([0, *occurrences.values()], pa.int64()), pa.array([texts[term] for term in found], pa.int64())], schema=COUNTS)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                occurrences, texts = groups.setdefault((lang, source), (Counter(), Counter()))
                found = terms(text.as_py())
                held -= len(occurrences)
                occurrences.update(found)
                texts.update(set(found))
                held += len(occurrences)
                if held + len(groups) > COUNTS_AT_ONCE:
                    yield from (of_group(*group, counts) for group, counts in groups.items())
                    groups, held = {}, 0
        yield from (of_group(*group, counts) for group, counts in groups.items())

    rows = docs.select(*[whole(F.col(name).cast("string")).alias(name) for name in ("lang", "source", "text")])
    return rows.mapInArrow(of_batches, "lang string, source string, term string, n long, docs long")


def kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """The terms that each language keeps, with their count there (``lang_n``) and the ``sources`` that use them.

    The empty term of every language stays too.  Rows are dealt by term once;
    adding up by source and then by language needs no further shuffle."""
    # The term leads the keys, since sorting compares the start of the first one and few languages differ.
    in_source = counts.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        in_source.groupBy("term", "lang")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where((F.col("docs") >= least_documents) | (F.col("term") == "")).drop("docs")
    )


def chance(n: Column, total: Column) -> Column:
    """The smoothed chance of a term that occurs ``n`` times, ``total`` being all occurrences and all kept terms.

    The quotient is taken three digits at a time, so whole numbers up to 9e15
    neither overflow nor need wider arithmetic."""
    rest, found = n + 1, F.lit(0).cast("long")
    for _ in range(3):
        found, rest = 1000 * found + F.call_function("div", 1000 * rest, total), 1000 * rest % total
    return found + 1


def price(p: np.ndarray, q: np.ndarray) -> int:
    """What the chances ``p`` cost against the chances ``q``."""
    return int(((p - q) * (p - q) // q).sum())


def price_both_ways(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int], terms: int) -> tuple[int, int]:
    """The price of two sources against each other in a part of the vocabulary with ``terms`` terms.

    A source is given as the sorted numbers of its terms, their chances and
    the chance of any other term.  The terms of the shorter list leap through
    the longer one, each by a binary search, so a small source costs little
    beside a large one."""
    if len(a[0]) > len(b[0]):
        return price_both_ways(b, a, terms)[::-1]
    (few, p, no_p), (many, q, no_q) = a, b
    at = np.searchsorted(many, few)
    common = np.zeros(len(few), bool)
    inside = at < len(many)
    common[inside] = many[at[inside]] == few[inside]
    alone = np.ones(len(many), bool)
    alone[at[common]] = False
    absent = terms - len(few) - int(alone.sum())
    no_p, no_q = np.array([no_p]), np.array([no_q])
    pairs = [(p[common], q[at[common]]), (p[~common], no_q), (no_p, q[alone])]
    return (sum(price(x, y) for x, y in pairs) + absent * price(no_p, no_q),
            sum(price(y, x) for x, y in pairs) + absent * price(no_q, no_p))


def source_arrays(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms of every source as sorted arrays, one row for each part of its language's vocabulary.

    ``ids`` are the terms' numbers in their part, ``chances`` their chances in
    the source, ``other`` is the chance of a term that it lacks, and
    ``part_terms`` counts the part's terms.  The empty term has number 0; it
    makes sure that every source has a row in some part, and counts nothing."""
    parts = 1 + kept.count() // TERMS_TOGETHER
    # The empty term goes into every part, so all sources of a language meet in all parts.
    part = F.when(F.col("term") == "", F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int")))
    of_part = Window.partitionBy("lang", "part")
    numbered = kept.select("lang", "term", "sources", F.explode(part).alias("part")).select(
        "lang", "part", "sources", (F.row_number().over(of_part.orderBy("term")) - 1).alias("id"),
        (F.count(F.lit(1)).over(of_part) - 1).alias("part_terms"))
    used = numbered.select("lang", "part", "part_terms", "id", F.inline("sources")).join(groups, ["lang", "source"])
    of_term = F.when(F.col("id") > 0, F.struct("id", chance(F.col("n"), F.col("total")).alias("chance")))
    arrays = used.groupBy("part", "lang", "source").agg(
        F.first("part_terms").alias("part_terms"), F.first("total").alias("total"), F.sort_array(F.collect_list(of_term)).alias("terms"))
    return arrays.select(
        "lang", "part", "part_terms", "source", F.col("terms.id").alias("ids"), F.col("terms.chance").alias("chances"),
        F.when(F.col("total") > 0, chance(F.lit(0).cast("long"), F.col("total"))).otherwise(F.lit(1)).alias("other"))


def priced_pairs(arrays: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value``.

    Both sources of a pair meet in one row for each part of the vocabulary."""
    a = arrays.select("lang", "part", "part_terms", *[F.col(name).alias(f"{name}_a") for name in ("source", "ids", "chances", "other")])
    b = arrays.select("lang", "part", *[F.col(name).alias(f"{name}_b") for name in ("source", "ids", "chances", "other")])
    pairs = a.join(b, ["lang", "part"]).where("source_a < source_b")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            def side(name: str, row: int) -> tuple[np.ndarray, np.ndarray, int]:
                ids, chances = (batch[f"{column}_{name}"][row].values.to_numpy() for column in ("ids", "chances"))
                return ids, chances, batch[f"other_{name}"][row].as_py()

            values = [price_both_ways(side("a", row), side("b", row), terms) for row, terms in enumerate(batch["part_terms"].to_pylist())]
            yield pa.record_batch({
                "lang": batch["lang"], "source_a": batch["source_a"], "source_b": batch["source_b"],
                "a_to_b": pa.array([value for value, _ in values], pa.int64()),
                "b_to_a": pa.array([value for _, value in values], pa.int64())})

    priced = pairs.mapInArrow(of_batches, "lang string, source_a string, source_b string, a_to_b long, b_to_a long")
    both = priced.groupBy("lang", "source_a", "source_b").agg(F.sum("a_to_b").alias("a_to_b"), F.sum("b_to_a").alias("b_to_a"))
    return both.select("lang", F.inline(F.array(
        F.struct(F.col("source_a").alias("source"), F.col("source_b").alias("item"), F.col("a_to_b").alias("value")),
        F.struct(F.col("source_b").alias("source"), F.col("source_a").alias("item"), F.col("b_to_a").alias("value")))))


def telling_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does, with what each costs against the language."""
    p, q = F.col("p"), F.col("q")
    return (
        kept.where("term != ''").select("lang", "term", "lang_n", F.inline("sources")).join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), chance(F.col("n"), F.col("total")).alias("p"),
                chance(F.col("lang_n"), F.col("lang_total")).alias("q"))
        .where(p > q).select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
    )


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How every source of ``docs`` (``text``, ``lang``, ``source``) differs from the others of its language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` prices the source against each other one, part ``term``
    names the ``top_terms`` words that it uses more than its language.  Higher
    values come first, ties in the order of their UTF-8 bytes.  Null texts,
    languages and sources count as empty ones; a language that keeps no term
    has pairs of value 0 and no terms.  Repeated rows count each time."""
    kept = stored(kept_terms(term_counts(docs), least_documents), "kept_terms")
    terms = F.sum((F.col("term") != "").cast("long")).alias("terms")
    languages = kept.groupBy("lang").agg(terms, F.sum("lang_n").alias("lang_n"))
    groups = stored(
        kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("source_n")).join(languages, "lang")
        .select("lang", "source", (F.col("source_n") + F.col("terms")).alias("total"), (F.col("lang_n") + F.col("terms")).alias("lang_total")),
        "source_totals")
    arrays = stored(source_arrays(kept, groups), "source_terms")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(priced_pairs(arrays), "pair").unionByName(
        ranked(telling_terms(kept, groups), "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit(read(spark, base_dir, "documents"))
