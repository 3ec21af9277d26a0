"""Long, repeated and unusual rows.  All texts, keys and labels are made up for the tests."""

import random
import time

import pytest

from shelfline.llm import exact_dedup, language, mixing, packing, secrets, url_filter, words


def test_no_known_language(spark):
    docs = spark.createDataFrame([(1, "the river", None), (2, None, None), (None, "a mill", None)], "doc_id long, text string, lang string")
    assert [tuple(row)[2:] for row in language.identify(docs).collect()] == [("und", 0.0)] * 3


def test_more_telling_terms_than_a_text_has_words(spark):
    rare = [f"spam{i}" for i in range(600)]
    rows = [(i, " ".join(random.Random(i).choices(rare if i % 2 else ["mill", "river", "town", "bread"], k=60)), i % 2) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, poor int")
    labels = docs.selectExpr("doc_id", "if(poor = 1, 'poor', 'good') as domain")
    _, weights = mixing.term_weights(docs, labels, ["good", "poor"], 1000)
    assert {term for _, term, _ in weights} >= set(rare)
    found = mixing.mix(docs, labels, {"good": 0.9, "poor": 0.1}).collect()
    assert all((row["domain"] == "poor") == (row["doc_id"] % 2 == 1) for row in found)


def test_one_original_stays_where_an_id_repeats(spark):
    rows = [(1, "a b"), (1, "ab "), (1, "ab"), (2, "ab"), (3, "c"), (3, "c"), (3, "d")]
    found = exact_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(row["kept"] for row in found if row["group_size"] == 4) == 1
    assert all(row["kept"] for row in found if row["doc_id"] == 3)


def test_long_chunks_and_words_are_not_kept_in_memory():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.ChunkEncoder(file.read())
    text = " ".join([*("東京" * 50 + str(i) for i in range(50)), "short", "words"])
    assert encoder.ids(text) == encoder.encode([text])[0]
    assert set(encoder.known) == {"short", "words"}
    table = words.WordTable(lambda word: [len(word)], 1, capacity=10)
    assert [table.total(["x" * 1000, "y"]).tolist() for _ in range(3)] == [[1001.0]] * 3
    assert table.letters == 1001


@pytest.mark.parametrize("dots", [True, False])
def test_long_hosts(spark, dots):
    hosts = [("a." if dots else "ab") * 50_000 + end for end in (".com", ".example.com", "x.org")]
    pages = spark.createDataFrame([(i, f"http://{host}/en/") for i, host in enumerate(hosts)], "page_id long, url string")
    assert [row["rule"] for row in url_filter.judge_urls(pages, url_filter.PAGE_RULES).orderBy("page_id").collect()] == [
        "com/", "example.com/en/", None]


def test_many_known_spans_take_linear_time():
    text = " ".join(f"secret {random.Random(i).getrandbits(128):032x}" for i in range(50_000))
    start = time.perf_counter()
    known = secrets.base_spans(text)
    assert len(known) >= 49_000
    secrets.novel_spans(text, known, secrets.Compressor())
    assert time.perf_counter() - start < 60
