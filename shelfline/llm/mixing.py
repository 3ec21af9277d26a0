"""Mixing documents to target weights, with soft membership in domains.

A naive Bayes classifier, learned from a labelled table, gives every document
a probability for each domain.  Projected gradient descent then finds a rate
for every document, never negative, so that the expected number of tokens of
each domain meets its target in the least squares sense.  The rate of a
document depends on its probabilities only, so each step of the descent is one
aggregation over the distinct probabilities.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from json import dumps
from math import log
from warnings import warn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.text import read, stored, whole

LABELLED_ROWS = 20_000
TERM_BUCKETS = 1 << 12
CLEAR_DIFFERENCE = 5.0  # standard deviations by which a telling term's count in a domain exceeds chance
LIFT = 3.0  # times by which its rate exceeds that outside the domain, so that the many common words don't outvote it
SUPPORT = 0.01  # share of a domain's labelled rows that a telling term must be in, so that no group of copies makes one
ROUNDS = 60
TOLERANCE = 1e-3

NEVER = -1e9  # log weight of a domain that no labelled text shows

DOMAIN_WEIGHTS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
UNWANTED = ("poor", "toxic")


def with_terms(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tokens`` (words of letters and digits) and the distinct ``terms`` of each text.

    Two terms describe the text as a whole: how many other characters there
    are for each word, and which share of the words is new."""
    lower = F.lower(whole(F.col("text")))
    found = docs.select("doc_id", lower.alias("lower")).select(
        "doc_id", "lower", F.array_remove(F.split("lower", "[^\\p{L}\\p{N}]+"), "").alias("words"))
    distinct = found.select("doc_id", "lower", "words", F.size("words").cast("long").alias("tokens"),
                            F.array_distinct("words").alias("distinct"))
    gaps = F.char_length("lower") - F.char_length(F.array_join("words", ""))
    words = F.greatest("tokens", F.lit(1))
    return distinct.select("doc_id", "tokens", F.concat(
        "distinct",
        F.array(F.concat(F.lit("gap "), F.least(F.floor(gaps / words), F.lit(9)).cast("string")),
                F.concat(F.lit("new "), F.floor(10 * F.size("distinct") / words).cast("string")))).alias("terms"))


def bucket_of(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def term_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], labelled_rows: int,
                 unwanted: Collection[str] = UNWANTED) -> tuple[list[float], list[tuple[int, str, list[float]]]]:
    """Each domain's log weight for a text without telling terms, and what each telling term adds, with its bucket.

    At most ``labelled_rows`` labelled rows of ``docs``, chosen by a hash of
    their id, are learned from, equal texts once.  As a telling term is in a
    fixed share of a domain's texts, there are at most ``1 / SUPPORT`` times as
    many as a text has words; all of them count.  Where there are ``unwanted`` domains only their terms are
    telling: wanted text has many languages and kinds, and one that lacks the
    terms of another is no worse."""
    known = labelled.where(F.col("domain").isin(domains)).join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(labelled_rows)
                    .select("doc_id", "domain"), "labelled_rows")
    taken = docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    distinct = taken.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    rows = with_terms(distinct).join(F.broadcast(sample), "doc_id")
    in_domains = [F.count_if(F.col("domain") == name).alias(f"n{k}") for k, name in enumerate(domains)]
    # Every row also counts under an empty term, which no text has, so that one pass gives the sizes too.
    # A plain explode filters by the size of its array, which Spark would find for all documents, not the labelled ones.
    terms = F.explode_outer(F.concat(F.array(F.lit("")), "terms"))
    counts = stored(rows.select("domain", terms.alias("term")).groupBy("term").agg(*in_domains), "term_counts")
    sizes = list((counts.where("term = ''").drop("term").first() or [0] * len(domains)))
    total = sum(sizes)
    seen = reduce(Column.__add__, [F.col(f"n{k}") for k in range(len(domains))])

    marked = [k for k, name in enumerate(domains) if name in unwanted] or range(len(domains))

    def excess(n: Column, size: int) -> Column:
        share = size / total
        often = (n >= SUPPORT * size) & (n / size >= LIFT * (seen - n) / (total - size))
        return F.when(often, (n - seen * share) / F.sqrt(seen * share * (1 - share)))

    difference = F.greatest(F.lit(0.0), F.lit(0.0), *[
        excess(F.col(f"n{k}"), size) for k, size in enumerate(sizes) if k in marked and 0 < size < total])
    telling = (counts.withColumn("difference", difference).where(F.col("difference") >= CLEAR_DIFFERENCE)
               .orderBy("term").select(bucket_of(F.col("term")), "term", *[f"n{k}" for k in range(len(domains))]).collect())
    without = [log(size / total) if size else NEVER if total else 0.0 for size in sizes]
    weights = []
    for bucket, term, *found in telling:
        # A domain of few labelled rows takes after all of them, or the terms it lacks would seem likely in it.
        usual = (sum(found) + 0.5) / (total + 1)
        chances = [(n + usual) / (size + 1) for n, size in zip(found, sizes, strict=True)]
        without = [weight + log(1 - chance) for weight, chance in zip(without, chances, strict=True)]
        weights.append((bucket, term, [log(chance / (1 - chance)) for chance in chances]))
    return without, weights


def posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
               labelled_rows: int = LABELLED_ROWS, unwanted: Collection[str] = UNWANTED) -> DataFrame:
    """``doc_id``, ``tokens`` and a column ``p0``, ``p1``... for the probability of each domain."""
    without, weights = term_weights(docs, labelled, domains, labelled_rows, unwanted)
    # Telling terms by bucket, so that a word is compared with a few of them only.
    buckets: list[list[dict]] = [[] for _ in range(TERM_BUCKETS)]
    for bucket, term, of_domains in weights:
        buckets[bucket].append({"term": term, "weights": of_domains})
    names = F.from_json(F.lit(dumps([[entry["term"] for entry in bucket] for bucket in buckets])), "array<array<string>>")
    entries = F.from_json(F.lit(dumps(buckets)), "array<array<struct<term:string,weights:array<double>>>>")
    telling = F.filter("terms", lambda term: F.array_contains(F.get(names, bucket_of(term)), term))
    rows = with_terms(docs).select("doc_id", "tokens", F.transform(telling, lambda term: F.get(F.filter(
        F.get(entries, bucket_of(term)), lambda entry: entry["term"] == term), F.lit(0))["weights"]).alias("found"))

    def evidence(domain: int) -> Column:
        return F.aggregate("found", F.lit(without[domain]), lambda sum, weights: sum + F.get(weights, F.lit(domain)))

    scored = rows.select("doc_id", "tokens", *[evidence(k).alias(f"s{k}") for k in range(len(domains))])
    best = F.greatest(*[F.col(f"s{k}") for k in range(len(domains))], F.lit(-1e300))
    shares = scored.select("doc_id", "tokens", *[F.exp(F.col(f"s{k}") - best).alias(f"e{k}") for k in range(len(domains))])
    total = reduce(Column.__add__, [F.col(f"e{k}") for k in range(len(domains))])
    return shares.select("doc_id", "tokens", *[F.round(F.col(f"e{k}") / total, 3).alias(f"p{k}") for k in range(len(domains))])


def target_totals(natural: list[float], weights: list[float], limited: list[bool]) -> list[float]:
    """The tokens wanted of each domain, in the largest mixture that repeats no document.

    A limited domain gives its weight or, if it has less, all it has; the
    others share the rest by their weights, without those that have nothing."""
    sought = [k for k, total in enumerate(natural) if total and weights[k] and not limited[k]]
    weight_sought = sum(weights[k] for k in sought)
    supply = min((natural[k] * weight_sought / weights[k] for k in sought), default=0.0)
    # The limited domains soonest used up come first; the size is the least over how many of them are used up.
    scarce = sorted((k for k, held in enumerate(limited) if held and weights[k]), key=lambda k: natural[k] / weights[k])
    size = min(((supply + sum(natural[k] for k in scarce[:n])) / (1 - sum(weights[k] for k in scarce[n:]))
                for n in range(len(scarce) + 1) if sum(weights[k] for k in scarce[n:]) < 1), default=0.0)
    return [min(total, weight * size) if held else supply * weight / weight_sought if k in sought else 0.0
            for k, (total, weight, held) in enumerate(zip(natural, weights, limited, strict=True))]


def document_rate(rows: DataFrame, weights: list[float], limited: list[bool], most: float) -> Column:
    """The rate of a row of ``posteriors``, between 0 and ``most``, as an expression over its probabilities.

    If all rows have the same probabilities no rates can change the mixture,
    and each stays 1.  Warns if ``ROUNDS`` steps don't settle the rates."""
    chances = [F.col(f"p{k}") for k in range(len(weights))]
    groups = stored(rows.groupBy(*chances).agg(F.sum("tokens").alias("tokens")), "domain_posteriors")
    rate = F.lit(1.0)
    if groups.limit(2).count() < 2:
        return rate

    def totals() -> list[float]:
        return [total or 0.0 for total in groups.agg(*[F.sum(rate * p * F.col("tokens")) for p in chances]).first()]

    natural = totals()
    targets = target_totals(natural, weights, limited)
    reached, before = natural, None
    for _ in range(ROUNDS):
        if before and all(abs(new - old) <= TOLERANCE * most_total
                          for new, old, most_total in zip(reached, before, natural, strict=True)):
            break
        # Measured against a domain's natural total, a full step never overshoots.
        steps = [(total - target) / most_total if most_total else 0.0
                 for total, target, most_total in zip(reached, targets, natural, strict=True)]
        slope = reduce(Column.__add__, [p * step for p, step in zip(chances, steps, strict=True)])
        rate = F.least(F.lit(most), F.greatest(F.lit(0.0), rate - slope))
        reached, before = totals(), reached
    else:
        warn(f"the rates still changed after {ROUNDS} steps: {reached} tokens of the domains, {targets} wanted", stacklevel=3)
    return rate


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], most: float = 1.0,
        labelled_rows: int = LABELLED_ROWS, unwanted: Collection[str] = UNWANTED) -> DataFrame:
    """How often each row of ``docs`` (``doc_id``, ``text``) belongs in a mixture.

    ``labelled`` has a ``domain`` for some ``doc_id``; ``weights`` gives each
    domain's share of all tokens, for ``unwanted`` domains the largest share:
    if they have less text, no other text is left out for it.  Returns one row per input row: ``doc_id``,
    ``tokens``, ``domain`` (the most probable; first by name on a tie),
    ``membership`` (the probability of each domain, by name), ``rate`` and
    ``copies``, the rate made whole by a draw that depends on the id alone.
    ``most`` limits the rate; 1 repeats no document.  A null text has no
    tokens and the domains' prior probabilities.  Without labelled rows no
    domain can be told from another, and every rate is 1.
    """
    domains = sorted(weights)
    shares = [weights[name] / sum(weights.values()) for name in domains]
    rows = stored(posteriors(docs, labelled, domains, labelled_rows, unwanted), "document_posteriors")
    chances = F.array(*[f"p{k}" for k in range(len(domains))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return (
        rows.withColumn("rate", document_rate(rows, shares, [name in unwanted for name in domains], most))
        .select("doc_id", "tokens",
                F.get(F.lit(domains), F.array_position(chances, F.array_max(chances)).cast("int") - 1).alias("domain"),
                chances.alias("membership"), "rate", F.floor(F.col("rate") + draw).alias("copies"))
    )


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of every labelled document: toxic, else good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate of every document in a mixture of mostly good text."""
    return mix(read(spark, base_dir, "documents"), quality_domains(read(spark, base_dir, "labels")), DOMAIN_WEIGHTS)
