"""Differences between sources against a plain count.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfline.llm import divergence


def brute_force(rows, least_documents, top_terms):
    texts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        texts[lang or "", source or ""].append(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered))
    found = []
    for lang in {lang for lang, _ in texts}:
        sources = {source: docs for (of, source), docs in texts.items() if of == lang}
        in_docs = Counter(term for docs in sources.values() for doc in docs for term in set(doc))
        kept = sorted(term for term, n in in_docs.items() if n >= least_documents)
        counts = {source: Counter(term for doc in docs for term in doc) for source, docs in sources.items()}

        def chances(count, kept=kept):
            total = sum(count[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (count[term] + 1) // total for term in kept}

        p = {source: chances(count) for source, count in counts.items()}
        q = chances(sum(counts.values(), Counter()))

        def ranked(source, part, values):
            order = sorted(values, key=lambda pair: (-pair[1], pair[0].encode()))
            return [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]

        for source in sources:
            found += ranked(source, "pair", [(other, sum((p[source][t] - p[other][t]) ** 2 // p[other][t] for t in kept))
                                             for other in sources if other != source])
            found += ranked(source, "term", [(t, (p[source][t] - q[t]) ** 2 // q[t]) for t in kept
                                             if counts[source][t] and p[source][t] > q[t]])[:top_terms]
    return sorted(found)


def made_up():
    draw = random.Random(1)
    words = ["river", "Mill", "BREAD", "é", "É", "straße", "naïve", "x1y", "don't", "a_b", " ", "\U0001f600", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(draw.choices(words[i % 5:], k=draw.randrange(1, 40))), draw.choice(["en", "de", None]), f"s{draw.randrange(5)}")
            for i in range(150)]
    rows += [(None, "en", "no text"), ("", "en", "empty"), ("12 $", "en", None), ("once only", "la", "x"), ("other", "la", "y"), (None, None, None)]
    return rows + rows[:20] + [("mill " * 50_000, "en", "s1")]


@pytest.mark.parametrize(("terms_together", "counts_at_once"), [(4096, 1 << 19), (3, 10)])
def test_equals_a_plain_count(spark, monkeypatch, terms_together, counts_at_once):
    monkeypatch.setattr(divergence, "TERMS_TOGETHER", terms_together)
    monkeypatch.setattr(divergence, "COUNTS_AT_ONCE", counts_at_once)
    rows = made_up()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, n int, term string")
    found = divergence.audit(docs, 3, 7)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 3, 7)


def test_chances_of_large_counts_are_exact(spark):
    total = 9 * 10**14
    counts = [0, 1, 10**14, total - 1]
    rows = spark.createDataFrame([(n,) for n in counts], "n long").select(divergence.chance(F.col("n"), F.lit(total)))
    assert [row[0] for row in rows.collect()] == [1 + 10**9 * (n + 1) // total for n in counts]


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
