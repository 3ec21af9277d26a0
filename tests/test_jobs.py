"""Whole-table laws, brute-force comparisons and made-up edge cases."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from shelfline.functions.html import parse_html, select
from shelfline.operators import reports as R
from shelfline.operators.extraction import trim_pages
from shelfline.operators.graph import connected_components
from shelfline.operators.ids import number_rows, running_offsets
from shelfline.operators.mapping import map_formats, reroot_genres, map_genre_levels
from shelfline.operators.similarity import near_duplicates
from shelfline.plans import catalog, pages, reports


# ---------------------------------------------------------------- catalogue laws

def test_catalog_ids_gap_free(spark, odd):
    cat = catalog.build_catalog(spark, odd).select("ID", "store", "line_no").collect()
    assert len({r.ID for r in cat}) == len(cat)
    for store in "BCL":
        rows = sorted((r for r in cat if r.store == store), key=lambda r: r.line_no)
        assert [int(r.ID[1:]) for r in rows] == list(range(len(rows)))
        assert all(r.ID[0] == store for r in rows)
    books = spark.read.parquet(os.path.join(odd, "store_b_raw.parquet")).where(
        F.coalesce(F.col("category").contains("Könyv"), F.lit(False))).count()
    assert sum(1 for r in cat if r.store == "B") == books


def test_full_rows_within_relevant(spark, odd):
    relevant = {r.ID for r in catalog.relevant_rows(spark, odd).select("ID").collect()}
    full = {r.ID for r in catalog.full_rows(spark, odd).select("ID").collect()}
    assert full <= relevant


def test_harmonize_keeps_rows(spark, odd):
    cat = catalog.build_catalog(spark, odd)
    harmonized = catalog.harmonize_catalog(spark, odd)
    assert harmonized.count() == cat.count()
    assert harmonized.select("ID").distinct().count() == cat.count()


def test_completeness_sums(spark, odd):
    rows = reports.completeness_report(spark, odd).collect()
    overall = [r for r in rows if r.store is None][0]
    per_store = [r for r in rows if r.store is not None]
    assert sum(r.total for r in per_store) == overall.total
    assert sum(r.relevant for r in per_store) == overall.relevant
    assert sum(r.full for r in per_store) == overall.full


# ---------------------------------------------------------------- made-up edge cases


def test_numbering_does_not_depend_on_partitions(spark):
    ids = random.Random(3).sample(range(10**9), 3000)
    df = spark.createDataFrame([(i, "AB"[i % 2]) for i in ids], "line_no long, g string")
    expected = {}
    for g in "AB":
        for n, i in enumerate(sorted(i for i in ids if "AB"[i % 2] == g)):
            expected[i] = n
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), "line_no", ["g"], bucket_width=1 << 20).collect()
        assert {r.line_no: r.row_no for r in got} == expected


def test_running_offsets_match_prefix_sums(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(10**6), 2000)
    rows = [(k, "ABC"[k % 3], rnd.randint(0, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k long, g string, w long")
    expected = {}
    for g in "ABC":
        total = 0
        for k, _, w in sorted(r for r in rows if r[1] == g):
            expected[k] = total
            total += w
    for width, parts in ((64, 1), (1 << 10, 5), (1 << 30, 3)):
        got = running_offsets(df.repartition(parts), "k", "w", ["g"], bucket_width=width).collect()
        assert {r.k: r.offset for r in got} == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sales_rank_matches_one_global_order(spark, folder, request):
    base = request.getfixturevalue(folder)
    kept = pages.trim_pagination(spark, base).select("page_id", "page")
    cards = pages.extract_ranked_cards(spark, base).join(kept, "page_id")
    ranked = cards.select("page_id", "pos", "page").collect()
    ordered = sorted(ranked, key=lambda r: (r.page is None, r.page or 0, r.page_id, r.pos))
    expected = {(r.page_id, r.pos): n + 1 for n, r in enumerate(ordered)}
    got = {(r.page_id, r.pos): r.rank for r in pages.sales_rank(spark, base).collect()}
    assert got == expected


def _pearson(pairs):
    n = len(pairs)
    if n < 2:
        return None
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if sxx == 0 or syy == 0:
        return None
    return sxy / (sxx * syy) ** 0.5


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_price_score_correlation_brute_force(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = catalog.harmonize_catalog(spark, base).select("store", "First_Genre", "Price", "Score", "Reviews").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.store, r.First_Genre), []).append(r)
    got = {(r.store, r.First_Genre): r for r in reports.price_score_correlation(spark, base).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        scored = [r for r in g if r.Reviews is not None and r.Reviews > 0]
        ps = [(r.Price, r.Score) for r in scored if r.Price is not None and r.Score is not None]
        pr = [(r.Price, float(r.Reviews)) for r in g if r.Price is not None and r.Reviews is not None]
        sr = [(r.Score, float(r.Reviews)) for r in scored if r.Score is not None]
        out = got[k]
        assert (out.books, out.priced, out.priced_scored) == (len(g), sum(r.Price is not None for r in g), len(ps))
        assert _close(out.price_score, _pearson(ps)), k
        assert _close(out.price_reviews, _pearson(pr)), k
        assert _close(out.score_reviews, _pearson(sr)), k


def test_price_score_correlation_without_spread_is_null(spark):
    rows = [  # store, First_Genre, Price, Score, Reviews
        ("B", "one", 10.0, 4.0, 3), ("B", "flat", 5.0, 3.0, 1), ("B", "flat", 5.0, 4.5, 2),
        ("C", None, 1.0, 2.0, 1), ("C", None, 2.0, 4.0, 2), ("C", None, None, 5.0, 0),
    ]
    df = spark.createDataFrame(rows, "store string, First_Genre string, Price double, Score double, Reviews long")
    got = {(r.store, r.First_Genre): r for r in R.price_score_correlation(df).collect()}
    assert got[("B", "one")].price_score is None and got[("B", "one")].price_reviews is None
    assert got[("B", "flat")].price_score is None and abs(got[("B", "flat")].score_reviews - 1.0) < 1e-12
    assert abs(got[("C", None)].price_score - 1.0) < 1e-12 and got[("C", None)].books == 3


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_price_bands_by_format_brute_force(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = catalog.harmonize_catalog(spark, base).select("store", "Cover_Type_Std", "Price").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.store, r.Cover_Type_Std), []).append(r.Price)
    got = {(r.store, r.Cover_Type_Std): r for r in reports.price_bands_by_format(spark, base).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        known = sorted(p for p in prices if p is not None)
        out = got[k]
        assert (out.books, out.priced) == (len(prices), len(known))
        if not known:
            assert out.median_price is None and out.min_price is None
            continue
        # the quantile is the value at 1-based rank ceil(q * n) of the sorted prices
        at = [known[max(math.ceil(q * len(known)), 1) - 1] for q in (0.25, 0.5, 0.75)]
        assert [out.p25_price, out.median_price, out.p75_price] == at, k
        assert (out.min_price, out.max_price) == (known[0], known[-1])
        assert abs(out.avg_price - sum(known) / len(known)) < 1e-6


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_author_store_coverage_brute_force(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = catalog.build_catalog(spark, base).select("Author_Std", "Title_Std", "store").collect()
    stores_of = {}
    for r in rows:
        if (r.Author_Std or "").strip() and (r.Title_Std or "").strip():
            stores_of.setdefault((r.Author_Std, r.Title_Std), set()).add(r.store)
    expected = {}
    for (author, _), stores in stores_of.items():
        for store in stores:
            titles, only = expected.get((author, store), (0, 0))
            expected[(author, store)] = (titles + 1, only + (len(stores) == 1))
    got = {(r.Author_Std, r.store): r for r in reports.author_store_coverage(spark, base).collect()}
    assert set(got) == set(expected)
    for (author, store), (titles, only) in expected.items():
        out = got[(author, store)]
        mine = [s for (a, _), s in stores_of.items() if a == author]
        assert (out.titles, out.only_here) == (titles, only)
        assert out.author_titles == len(mine)
        assert out.author_stores == len(set().union(*mine))
        assert out.single_store_titles == sum(len(s) == 1 for s in mine)
        assert abs(out.coverage - titles / len(mine)) < 1e-12


def test_trim_pages(spark):
    rows = [  # page_id, store, kind, year, page, cards, items, no_products
        (1, "L", "listing", 2010, 1, 0, 40, False), (2, "L", "listing", 2010, 2, 0, 40, False),
        (3, "L", "listing", 2010, 3, 0, 12, False), (4, "L", "listing", 2010, 4, 0, 40, False),
        (5, "L", "listing", 1990, 1, 0, 40, False), (6, "L", "listing", 1990, 2, 0, 40, False),
        (7, "L", "listing", 2011, 1, 0, 40, False), (8, "L", "listing", 2011, 2, 0, 0, True),
        (9, "B", "ranked", None, 1, 20, 0, False), (10, "B", "ranked", None, 2, 0, 0, False),
        (11, "B", "ranked", None, 3, 20, 0, False), (12, "B", "listing", None, 10001, 5, 0, False),
        (13, "B", "listing", None, None, 5, 0, False),
    ]
    facts = spark.createDataFrame(rows, "page_id long, store string, kind string, year int, page int, "
                                        "cards int, items int, no_products boolean")
    kept = sorted(r.page_id for r in trim_pages(facts).collect())
    assert kept == [1, 2, 3, 5, 7, 9]


def test_genre_reroot_cases(spark):
    rows = [("C1", "C", "Carte", "Poezie"), ("C2", "C", "Opera", "Poezie"), ("C3", "C", "Carte", None),
            ("C4", "C", "Könyv", "Irodalom")]
    df = spark.createDataFrame(rows, "ID string, store string, Genre1 string, Genre2 string")
    for g in ["Genre3", "Genre4", "Genre5", "Genre6", "First_Genre", "Last_Genre", "Category_ID"]:
        df = df.withColumn(g, F.lit(None).cast("string"))
    lookup = spark.createDataFrame([("Poezie", "Irodalom > Szépirodalom > Vers")], "key string, value string")
    out = {r.ID: r for r in reroot_genres(map_genre_levels(df, lookup)).collect()}
    assert (out["C1"].Genre1, out["C1"].Genre2, out["C1"].Genre3, out["C1"].Genre4) == (
        "Könyv", "Irodalom", "Szépirodalom", "Vers")
    assert out["C1"].Category_ID == "KönyvIrodalSzépirVers"
    assert (out["C2"].Genre1, out["C2"].Genre2, out["C2"].Genre3) == ("Könyv", "Opera", None)
    assert (out["C3"].Genre1, out["C3"].First_Genre) == ("Carte", None)
    assert (out["C4"].Genre1, out["C4"].Genre2) == ("Könyv", "Irodalom")


def test_map_formats_exact(spark):
    cat = spark.createDataFrame([("B1", "Hardcover"), ("B2", "textil"), ("B3", None), ("B4", "hardcover")],
                                "ID string, Cover_Type string")
    lookup = spark.createDataFrame([("Hardcover", "keménytáblás ")], "key string, value string")
    out = {r.ID: (r.Cover_Type, r.Cover_Type_Std) for r in map_formats(cat, lookup).collect()}
    assert out == {"B1": ("keménytáblás ", "kemenytablas "), "B2": ("textil", None), "B3": (None, None),
                   "B4": ("hardcover", None)}


def test_html_tree_handles_broken_markup():
    # Made-up page markup for the test.
    page = ('<script>var s="</p><div>";</script><ul class="x"><li>a &amp; b<li>c</ul>'
            '<div class="card"><a class="t">one</a></div><div class="card"><h3>two</h3>')
    root = parse_html(page)
    assert [e.text() for e in select(root, "ul.x li")] == ["a & b", "c"]
    assert [e.text() for e in select(root, "div.card a.t")] == ["one"]
    assert len(select(root, "div.card")) == 2


# ---------------------------------------------------------------- brute force

def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    links = [(rnd.choice(nodes), f"g{rnd.randrange(80)}") for _ in range(150)]
    links += [(n, "hot") for n in nodes[:30]]  # one large group
    ldf = spark.createDataFrame(links, "node string, group string")
    labels = spark.createDataFrame([(n, n) for n in nodes], "node string, label string")
    got = {r.node: r.component for r in connected_components(ldf, labels).collect()}
    by_group = {}
    for n, g in links:
        by_group.setdefault(g, []).append(n)
    pairs = [(ms[0], m) for ms in by_group.values() for m in ms[1:]]
    assert got == _union_find(pairs, nodes)


def test_components_long_chain_settles_in_few_rounds(spark):
    # a path of 256 nodes needs 255 rounds of plain neighbour propagation;
    # with label jumping the number of rounds grows with its logarithm
    nodes = [f"n{i:03d}" for i in range(256)]
    order = list(reversed(nodes))
    links = [(order[i], f"g{i}") for i in range(255)] + [(order[i + 1], f"g{i}") for i in range(255)]
    ldf = spark.createDataFrame(links, "node string, group string")
    labels = spark.createDataFrame([(n, n) for n in nodes], "node string, label string")
    got = {r.node: r.component for r in connected_components(ldf, labels, max_rounds=16).collect()}
    assert got == {n: "n000" for n in nodes}


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(25)]
    titles = set()
    while len(titles) < 300:
        titles.add(" ".join(rnd.sample(vocab, rnd.randint(1, 7))))
    titles = sorted(titles) + ["a b c d e", "a b c d e f", "a  b c d", " ", ""]
    df = spark.createDataFrame([("S", t) for t in titles], "store string, t string")
    got = {(r.a, r.b) for r in near_duplicates(df, "t", "store", 0.8).collect()}
    words = {t: set(t.split()) for t in set(titles) if t.split()}
    truth = {(a, b) for a in words for b in words if a < b and
             len(words[a] & words[b]) / len(words[a] | words[b]) >= 0.8}
    assert got <= truth
    assert len(got) >= 0.95 * len(truth)


def test_near_duplicates_of_short_texts_are_complete(spark):
    # Each second text lacks one of five words: a similarity of exactly 0.8.
    pairs = [(f"a{i} b{i} c{i} d{i}", f"a{i} b{i} c{i} d{i} e{i}") for i in range(5000)]
    # These share four of six words and must not be compared with each other.
    apart = [f"one two three four x{i}" for i in range(3000)]
    # Long texts that differ in 3 of 15 words, one of them with 12 words.
    words = [f"w{i:02d}" for i in range(15)]
    pairs.append((" ".join(words[:12]), " ".join(words)))
    df = spark.createDataFrame([("S", t) for t in [*sum(pairs, ()), *apart]], "store string, t string")
    found = near_duplicates(df, "t", "store", 0.8)
    assert {(r.a, r.b, r.similarity) for r in found.collect()} == {(a, b, 0.8) for a, b in pairs}
    # Nothing as large as the texts with all their hashes is sent to every task.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_frequent_titles_exact(spark, odd):
    cat = catalog.build_catalog(spark, odd)
    n = cat.count()
    counts = {r.Title_Std: r["count"] for r in cat.groupBy("Title_Std").count().collect() if r.Title_Std}
    got = {r.Title_Std: r.rows for r in reports.frequent_titles(spark, odd).collect()}
    assert got == {t: c for t, c in counts.items() if c >= 0.001 * n}


@pytest.mark.parametrize("job", ["approx_distinct_authors"])
def test_approx_distinct_within_error(spark, odd, job):
    cat = catalog.build_catalog(spark, odd).where(F.length(F.trim("Author_Std")) > 0)
    exact = {r.store: r.n for r in cat.groupBy("store").agg(F.count_distinct("Author_Std").alias("n")).collect()}
    exact[None] = cat.select("Author_Std").distinct().count()
    got = {r.store: r.authors for r in reports.approx_distinct_authors(spark, odd).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.03 * v
