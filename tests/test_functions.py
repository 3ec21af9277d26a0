"""Case tables for the scalar rules (one row per case).

Author names, titles, publishers and page snippets in these cases are made
up for the tests."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from shelfline.functions.genres import category_id
from shelfline.functions.numbers import halve_and_round1, to_amount, to_count
from shelfline.functions.text import clean, letters_in_keys, match_key, spans_of_several
from shelfline.operators.extraction import assemble_price, listing_coordinates, rating_text, split_spec
from shelfline.operators.standardize import (
    clean_author_b,
    cut_author_from_title,
    recover_cover_year,
    split_publisher_year,
    valid_cover,
)


def one(spark, expr, *values, schema=None):
    cols = [f"c{i}" for i in range(len(values))]
    schema = schema or ", ".join(f"{c} string" for c in cols)
    df = spark.createDataFrame([tuple(values)], schema)
    return df.select(expr(*[F.col(c) for c in cols]).alias("r")).first()["r"]


@pytest.mark.parametrize("text,key", [
    ("Presa Universitară Clujeană", "presa universitara clujeana"),
    ("Simon & Schuster", "simon  schuster"),
    ("L&S SOFT", "ls soft"),
    ("Straße ﬁn²", "strae fin2"),
    ("Kovács Éva", "kovacs eva"),
])
def test_match_key(spark, text, key):
    assert one(spark, match_key, text) == key


def test_match_keys_of_all_characters(spark):
    texts = [f"É {chr(code)}x" for code in range(1, 0x30000) if not 0xD800 <= code < 0xE000]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", match_key("text").alias("key"))
    for text, key in found.collect():
        bare = "".join(char for char in unicodedata.normalize("NFKD", text) if unicodedata.category(char) != "Mn")
        assert key == re.sub(r"[^a-z0-9\s]", "", bare.lower()), ascii(text)


def test_few_spans_find_characters_of_several_letters():
    # Every character of every text is compared with each span.
    found = re.compile(re.sub(r"\\x\{([0-9A-F]+)\}", lambda code: re.escape(chr(int(code[1], 16))), spans_of_several()))
    assert all(found.match(char) for char in letters_in_keys()[1])
    assert spans_of_several().count("-") < 20 and not found.search("Árvíztűrő – „tükörfúrógép” Ștefan")


@pytest.mark.parametrize("raw,cleaned", [
    ("  x y \t", "x y"),
    (" 　N/A\x1c", None),
    ("Null", "Null"),
    ("nan", None),
    ("", None),
    ("a ", "a"),
])
def test_clean(spark, raw, cleaned):
    assert one(spark, clean, raw) == cleaned


@pytest.mark.parametrize("title,author,expected", [
    ("Kovács Éva: A kert", "Kovacs Eva", "A kert"),
    ("Drumul - Ana Pop", "Ana Pop", "Drumul"),
    ("Anatomie", "Ana", "tomie"),
    ("J.R. Smith: Roads", "JR Smith", "th: Roads"),
    ("Drumul", "Лев", "Drumul"),
    ("Drumul", None, "Drumul"),
])
def test_cut_author_from_title(spark, title, author, expected):
    def expr(t, a):
        return cut_author_from_title(t, a, match_key(t), match_key(a))
    assert one(spark, expr, title, author) == expected


@pytest.mark.parametrize("author,expected", [
    ("Kiss Anna (szerk.) és Nagy Béla", "Kiss Anna, Nagy Béla"),
    ("Szerkesztette: dr. Jan van Dam 2", "Jan van Dam"),
    ("SZERZŐ ...", None),
])
def test_clean_author_b(spark, author, expected):
    assert one(spark, clean_author_b, author) == expected


@pytest.mark.parametrize("text,name,year", [
    ("Alfa Kiadó, 2019", "Alfa Kiadó", "2019"),
    ("Alfa, Budapest, 2019", "Alfa", None),
    ("Alfa, 2019. május", "Alfa", "2019"),
    ("Alfa", "Alfa", None),
])
def test_split_publisher_year(spark, text, name, year):
    assert one(spark, lambda c: F.struct(*split_publisher_year(c)), text) == (name, year)


@pytest.mark.parametrize("cover,expected", [
    ("320 oldal", None), ("kemény kötés", "kemény kötés"), ("ISBN: 978", None),
])
def test_valid_cover(spark, cover, expected):
    assert one(spark, valid_cover, cover) == expected


@pytest.mark.parametrize("language,cover,year", [
    ("keménytábla, Gyártási év: 2011", "kemény", "2011"),
    ("kemény, 21 cm, Gyártási év: 2011", "Paperback", "2020"),
    (None, "Paperback", "2020"),
    ("Romana", "Paperback", "2020"),
])
def test_recover_cover_year(spark, language, cover, year):
    def expr(lang, ed, date):
        return F.struct(*recover_cover_year(lang, ed, date))
    assert one(spark, expr, language, "Paperback", "2020") == (cover, year)


@pytest.mark.parametrize("text,value", [
    ("45,90 RON", 45.9), ("1.234,56", None), ("-5", 5.0), ("4 990 Ft", 4990.0), ("4.990", 4.99), ("abc", None),
])
def test_to_amount(spark, text, value):
    assert one(spark, to_amount, text) == value


@pytest.mark.parametrize("text,value", [
    ("3,9", 3), ("320 oldal", None), ("12d", None), ("-2.7", -2), ("1e3", 1000), ("inf", None), ("1e400", None),
])
def test_to_count(spark, text, value):
    assert one(spark, to_count, text) == value


def test_halve_and_round1_matches_python(spark):
    values = [i / 100 for i in range(0, 1001)] + [0.3, 0.9, 8.5, 2.5, 7.35]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: r["r"] for r in df.select("v", halve_and_round1(F.col("v")).alias("r")).collect()}
    for v in values:
        assert got[v] == round(v / 2, 1), v


@pytest.mark.parametrize("url,store,expected", [
    ("https://shop.example/carti?ft&fsv_77563=0008202002&iv.pg=3&isf=1", "L", (2002, 3)),
    ("https://shop-b.example/lista?page=260", "B", (None, 260)),
    ("https://shop-b.example/lista?page=x", "B", (None, None)),
])
def test_listing_coordinates(spark, url, store, expected):
    assert one(spark, lambda u, s: F.struct(*listing_coordinates(u, s)), url, store) == expected


@pytest.mark.parametrize("spec,expected", [
    ("320 oldal･kemény kötés･ISBN: 978", ("magyar", "320", "kemény kötés", "978")),
    ("angol･kötve･ISBN: 978", ("angol", None, "ISBN: 978", None)),
    ("320 oldal", ("magyar", None, None, None)),
])
def test_split_spec(spark, spec, expected):
    def expr(c):
        p = split_spec(c)
        return F.struct(p["language"], p["pages"], p["edition"], p["code"])
    assert one(spark, expr, spec) == expected


@pytest.mark.parametrize("full,fraction,expected", [
    ("9999", "99", "99.99"), ("54 lei", "33", "54.33"), ("5433 lei", "33", "54.33"), ("12 lei", None, "12"),
])
def test_assemble_price(spark, full, fraction, expected):
    assert one(spark, assemble_price, full, fraction) == expected


@pytest.mark.parametrize("text,expected", [
    ("4.5 (12 review-uri)", ("4.5", "12")), (None, ("0", "0")), ("5", ("0", "0")),
])
def test_rating_text(spark, text, expected):
    assert one(spark, lambda c: F.struct(*rating_text(c)), text) == expected


def test_category_id_drops_signs_of_all_levels_at_once(spark):
    levels = spark.createDataFrame([("Könyv", "Kert & otthon", None, "- ! -")], "a string, b string, c string, d string")
    ids = levels.select(category_id(["a", "b", "c", "d"]), category_id(["a", "b", "c", "d"], leaf_first=False), category_id(["c", "d"]))
    assert tuple(ids.first()) == ("KertKönyv", "KönyvKert", None)
    # A pattern for each level would take most of the time.
    assert levels.select(category_id(["a", "b", "c", "d"]).alias("id"))._jdf.queryExecution().analyzed().toString().count("regexp_replace(") <= 2
