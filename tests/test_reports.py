"""Reports and dimensions compared with plain Python over the same catalogue rows."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from shelfline.functions.genres import LEVELS
from shelfline.plans import catalog, reports


def dicts(frame):
    return [row.asDict() for row in frame.collect()]


def in_order(rows):
    return sorted(rows, key=lambda row: (row["store"], row["line_no"]))


@pytest.fixture(scope="module")
def books(spark, odd):
    return in_order(dicts(catalog.build_catalog(spark, odd)))


@pytest.fixture(scope="module")
def shared(spark, odd):
    return in_order(dicts(catalog.harmonize_catalog(spark, odd)))


def filled(rows, field):
    return [row[field] for row in rows if row[field] is not None]


def grouped(rows, *fields):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[field] for field in fields)].append(row)
    return groups


def test_distinct_values_and_dimensions(spark, odd, books):
    pairs = {"Author": "Author_Std", "Publisher": "Publisher_Std", "Genre1": None, "Cover_Type": None}
    expected = {(row["store"], field, row[field], row[std] if std else None) for row in books for field, std in pairs.items()}
    found = [tuple(row) for row in reports.store_distinct_values(spark, odd).select("store", "field", "value", "value_std").collect()]
    assert len(found) == len(expected) and set(found) == expected

    authors = {row["Author_Std"]: row["Author"] for row in dicts(reports.author_dimension(spark, odd))}
    assert authors == {key: rows[0]["Author"] for (key,), rows in grouped(books, "Author_Std").items()}
    publishers = [tuple(row) for row in reports.publisher_dimension(spark, odd).select("Publisher", "Publisher_Std").collect()]
    assert Counter(publishers) == Counter({(row["Publisher"], row["Publisher_Std"]) for row in books})
    formats = [row["Format"] for row in dicts(reports.format_dimension(spark, odd))]
    assert Counter(formats) == Counter({cover for cover in filled(books, "Cover_Type") if "Szállító" not in cover})
    genres = [row["Category"] for row in dicts(reports.category_dimension(spark, odd))]
    assert Counter(genres) == Counter({name.strip() for level in LEVELS for name in filled(books, level)})


def test_summary_and_completion(spark, odd, books):
    stores = Counter(row["store"] for row in books)
    assert dicts(reports.catalog_summary(spark, odd)) == [{
        "total": len(books), "store_b": stores["B"], "store_c": stores["C"], "store_l": stores["L"],
        "distinct_authors": len(set(filled(books, "Author"))), "distinct_publishers": len(set(filled(books, "Publisher"))),
        "avg_price": pytest.approx(mean(filled(books, "Price"))), "with_cover": len(filled(books, "Cover_Type"))}]
    found = {(row["store"], row["field"]): row["pct"] for row in dicts(reports.field_completion(spark, odd))}
    groups = {store: rows for (store,), rows in grouped(books, "store").items()} | {None: books}
    assert found == pytest.approx({(store, field): 100 * len(filled(rows, field)) / len(rows)
                                   for store, rows in groups.items() for field in catalog.FULL_FIELDS})


def test_formats_and_genres(spark, odd, shared):
    covers = filled(shared, "Cover_Type")
    assert dicts(reports.format_report(spark, odd)) == [
        {"total": len(shared), "with_cover": len(covers), "distinct_covers": len(set(covers))}]
    stores = grouped(shared, "store")
    found = {(row["store"], row["level"]): (row["total"], row["distinct_values"]) for row in dicts(reports.genre_cardinality(spark, odd))}
    assert found == {(store, level): (len(stores[store,]), len(set(filled(stores[store,], level)))) for store in "CL" for level in LEVELS}
    sample = {row["ID"]: row for row in dicts(reports.genre_sample(spark, odd))}
    assert sample == {row["ID"]: {name: row[name] for name in ["store", "ID", *LEVELS]} for rows in stores.values() for row in rows[:5]}
    shares = {(row["store"], row["First_Genre"]): (row["books"], row["share"]) for row in dicts(reports.genre_share_by_store(spark, odd))}
    expected = grouped(shared, "store", "First_Genre")
    assert shares.keys() == expected.keys()
    for (store, genre), rows in expected.items():
        assert shares[store, genre] == (len(rows), pytest.approx(len(rows) / len(stores[store,])))


def test_prices(spark, odd, books):
    named = [row for row in books if (row["Title_Std"] or "").strip() and (row["Author_Std"] or "").strip() and row["Price"] is not None]
    offers = {key: rows for key, rows in grouped(named, "Title_Std", "Author_Std").items() if len({r["store"] for r in rows}) > 1}
    found = {(row["Title_Std"], row["Author_Std"]): row for row in dicts(reports.cross_store_price_compare(spark, odd))}
    assert found.keys() == offers.keys()
    for key, rows in offers.items():
        low, high = min((r["Price"], r["store"]) for r in rows), max(r["Price"] for r in rows)
        row = found[key]
        assert (row["offers"], row["min_price"], row["cheapest_store"], row["max_price"]) == (len(rows), *low, high)
        assert row["spread_pct"] == (pytest.approx(100 * (high - low[0]) / low[0]) if low[0] else None)
    publishers = {key: rows for key, rows in grouped(books, "store", "Publisher_Std").items() if key[1] is not None}
    stats = {(row["store"], row["Publisher_Std"]): row for row in dicts(reports.publisher_price_stats(spark, odd))}
    assert stats.keys() == publishers.keys()
    for key, rows in publishers.items():
        prices, scores = filled(rows, "Price"), filled([r for r in rows if (r["Reviews"] or 0) > 0], "Score")
        row = stats[key]
        assert (row["books"], row["priced"], row["max_price"]) == (len(rows), len(prices), max(prices, default=None))
        assert row["avg_price"] == (pytest.approx(mean(prices)) if prices else None)
        assert row["avg_score"] == (pytest.approx(mean(scores)) if scores else None)


def test_best_sellers(spark, odd, books):
    ranks = {row["line_no"]: row["rank"] for row in dicts(spark.read.parquet(f"{odd}/store_b_raw.parquet"))}
    ranked = [row | {"rank": int(ranks[row["line_no"]])} for row in books
              if row["store"] == "B" and row["First_Genre"] is not None and (ranks[row["line_no"]] or "").strip().isdigit()]
    expected = {(genre, place): row["ID"] for (genre,), rows in grouped(ranked, "First_Genre").items()
                for place, row in enumerate(sorted(rows, key=lambda r: (r["rank"], r["line_no"]))[:10], 1)}
    found = dicts(reports.best_sellers_per_genre(spark, odd))
    assert {(row["First_Genre"], row["place"]): row["ID"] for row in found} == expected and len(found) == len(expected)
