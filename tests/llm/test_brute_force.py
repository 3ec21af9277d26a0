"""Text operators against plain Python on random rows, some of them repeated.

All texts, addresses and secrets are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import log

import pytest
from xxhash import xxh64_intdigest

from shelfline.llm import cotraining, quality_rules, secrets, simhash, url_filter


def with_repeats(rows):
    return [*rows, *rows[:20], (None, *rows[0][1:]), (None, *rows[0][1:])]


def test_rules_of_random_addresses(spark):
    rng = random.Random(1)
    urls = [rng.choice(["http://", "https://", "", "x://y://"]) + ".".join(rng.choices(["www", "Example.com", "www.example.com", "com", "net", "a", ""], k=rng.randint(0, 4)))
            + "".join(rng.choices(["/", "en", "es/", "/fr/", "/en/", "?", "#", "a"], k=rng.randint(0, 4))) for _ in range(3000)]
    rows = with_repeats([(i, url) for i, url in enumerate([None, *urls])])

    def judged(url):
        rest = re.split("[?#]", (url or "").split("://", 1)[1])[0] if "://" in (url or "") else ""
        host, path = re.match("([^/]*)(.*)", rest).groups()
        host = host.lower()
        fitting = [rule for rule in url_filter.PAGE_RULES
                   if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
        rule = max(fitting, key=len, default=None)
        return host, path, rule, url_filter.PAGE_RULES.get(rule, url_filter.ALLOW)

    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.PAGE_RULES).collect()
    assert Counter(map(tuple, found)) == Counter((i, *judged(url)) for i, url in rows)
    assert len({row["rule"] for row in found}) == 6


def test_secrets_in_known_formats(spark, tmp_path):
    rng = random.Random(2)
    parts = ["password", "PassWd", "secret", "token", "api_key", "apikey", '"', "'", " ", " = ", ":", "\n", "é", "AKIA", "ABCD1234", "AKIAABCDEFGH", "IJKLMN",
             "0123abcd", "4567cdef", "Zz/+9.-_", "wörter", "=="]
    rows = with_repeats([(i, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(1500)] + [(1500, None)])
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    value = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

    def expected(text):
        matches = [(m.start(), kind, m.end()) for kind, pattern, group, least in
                   [(0, value, 1, 12), (1, "AKIA[A-Z0-9]+", 0, 18), (2, "[0-9a-f]+", 0, 16)]
                   for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        spans = ",".join(f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(matches))
        return *[sum(kind == k for _, kind, _ in matches) for k in range(3)], hashlib.sha256(spans.encode()).hexdigest()

    found = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert Counter(tuple(row)[:5] for row in found) == Counter((i, *expected(text)) for i, text in rows)
    assert all(sum(row[kind] for row in found) > 10 for kind in ("n_assign", "n_access", "n_hex"))


def test_fingerprints_bit_by_bit():
    rng = random.Random(3)
    for length in [0, 1, 2, 3, 4, 50, 500]:
        words = rng.choices(["Mill", "river", "ÉTÉ", "été", "town", "a"], k=length)
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words]
        runs = [" ".join(lower[at:at + 3]) for at in range(max(1, length - 2))] if words else []
        hashes = [xxh64_intdigest(run, 42) for run in runs]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint("\t ".join(words)) & (2**64 - 1) == expected


def test_resemblance_to_trusted_text(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["mill", "river", "town", "bread", "spam", "win"], k=rng.randint(0, 30))) for _ in range(60)]
    rows = with_repeats(list(enumerate(texts)))

    def grams(text):
        words = text.split()
        hashed = [xxh64_intdigest(word, 42) for word in words]
        values = [*hashed, *(xxh64_intdigest(b.to_bytes(8, "little"), xxh64_intdigest(a.to_bytes(8, "little"), 42))
                             for a, b in zip(hashed, hashed[1:], strict=False)),
                  *(xxh64_intdigest(word[-2:], xxh64_intdigest("end", 42)) for word in words)]
        return [(value - (value >> 63 << 64)) % quality_rules.BUCKETS for value in values]

    trusted = set(range(0, 60, 3))
    target = Counter(gram for i, text in rows if i in trusted for gram in grams(text))
    raw = Counter(gram for _, text in rows for gram in grams(text))
    of_target, of_raw = target.total() + quality_rules.BUCKETS, raw.total() + quality_rules.BUCKETS
    ids = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    found = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"), ids).collect()
    assert len(found) == len(rows)
    for row in found:
        ratios = [log((target[g] + 1) / of_target) - log((raw[g] + 1) / of_raw) for g in grams(texts[row["doc_id"] or 0])]
        assert row["score"] == pytest.approx(sum(ratios) / max(len(ratios), 1), abs=1e-9)


def test_poor_text_that_only_its_words_give_away(spark):
    good, poor = "river bread stone".split(), "offer prize click".split()  # the same lengths
    rows = [(i, " ".join(random.Random(i).choices(["mill", "town", *(poor if i % 3 == 0 else good)], k=60)), "en", f"s{i % 4}")
            for i in range(300)]
    odd = [(1, None, None, None), (1, "", "en", None), (None, "word " * 50_000, "en", "s1"), *rows[:9]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id between 2 and 100").selectExpr("doc_id", "int(doc_id % 3 != 0) as label")
    found = cotraining.classify(docs, labels).collect()
    assert len(found) == 312
    assert all(row["good"] == (row["doc_id"] % 3 != 0) for row in found if (row["doc_id"] or 0) > 100)
